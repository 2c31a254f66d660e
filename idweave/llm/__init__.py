"""Preparation of text corpora for language-model training: mixing, filtering, deduplication, tokens, vector search."""
