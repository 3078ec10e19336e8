"""Data sources and sinks: input tables, the weather API, landing files and storage."""
