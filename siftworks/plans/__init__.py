"""Batch jobs, with one package or module per domain."""
