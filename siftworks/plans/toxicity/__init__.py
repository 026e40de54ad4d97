"""Toxicity detection: corpus preparation, a classifier ensemble and conversation analysis."""
