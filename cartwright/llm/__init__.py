"""Preparation of text, page and embedding collections for language-model training."""
