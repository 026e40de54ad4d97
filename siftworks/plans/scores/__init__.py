"""Per-run evaluation of stored classifier outputs."""
