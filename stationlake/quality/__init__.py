"""Data quality rules, the quality gate that enforces them, and diagnostic reports."""
