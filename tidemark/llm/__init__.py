"""Operators for preparing text corpora: cleaning, near-duplicates, language, models and packing."""
