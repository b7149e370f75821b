"""Readers and writers for text archives, typed tables, reports and mutable tables."""
