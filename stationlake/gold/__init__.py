"""The gold layer: summaries, rankings and trends built from the silver tables."""
