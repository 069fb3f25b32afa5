"""Corpus preprocessing for LLM training: filtering, deduplication, formatting and tokenization."""
