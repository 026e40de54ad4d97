"""Tables for a fact-checking site, updated incrementally from its action log."""
