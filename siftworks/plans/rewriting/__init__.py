"""Inclusive rewriting: sentence pairs, classifiers, draft post-processing, metrics and feedback."""
