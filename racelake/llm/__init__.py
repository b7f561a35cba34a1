"""Operators that turn a crawl into training data for language models."""
