"""Streaming jobs that run once over a stored table or a directory of incoming files."""
