"""Streaming jobs that incrementally read a table or directory and can be restarted at any point."""
