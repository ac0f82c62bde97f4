"""Structured Streaming jobs that incrementally update tables as invoices, edits and orders arrive."""
