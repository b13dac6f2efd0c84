"""Whole jobs over a store folder: read the tables, run the operators, write new versions."""
