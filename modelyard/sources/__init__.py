"""Readers and writers for tables, files and saved models."""
