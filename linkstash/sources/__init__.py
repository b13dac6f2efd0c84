"""Readers for stored tables, uploaded export files, web answers and old snapshots."""
