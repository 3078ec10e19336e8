"""Machine learning models trained on the daily readings."""
