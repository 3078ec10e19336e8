"""Operators that turn crawled pages, documents and dialogues into training data for language models."""
