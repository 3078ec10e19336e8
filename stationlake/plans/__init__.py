"""Scheduled jobs, each composed of extract, load, validation and export steps."""
