"""The three datasets behind the public dashboard."""
