"""Readers and writers for tables, streams, CSV, saved filters and saved models."""
