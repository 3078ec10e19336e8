"""Fetch weather for a catalog of locations and land it as JSON batches."""
