"""Structured Streaming jobs that incrementally update results from incoming lines and reports."""
