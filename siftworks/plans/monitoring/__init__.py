"""Batch monitoring of the services: request latency and embedding drift."""
