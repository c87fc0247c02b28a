"""Operators for preparing text corpora: quality, duplicates, tokens, packing."""
