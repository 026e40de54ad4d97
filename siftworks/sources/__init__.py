"""Readers for tables and source files; writers for exports, reports and stored tables."""
