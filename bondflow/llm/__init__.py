"""Preparing text corpora for language-model training: filters, deduplication, tokens, archives."""
