"""Structured Streaming jobs for edits, imports, archiving and feed publishing."""
