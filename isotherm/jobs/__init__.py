"""Batch jobs that combine operators to write reports and tables."""
