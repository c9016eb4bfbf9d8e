"""Preparing text corpora for training language models: filters, scores, deduplication and mixing."""
