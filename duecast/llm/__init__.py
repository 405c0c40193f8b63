"""Preparation of text corpora for training language models: cleaning, scoring, deduplication and mixing."""
