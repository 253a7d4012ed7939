"""Operators that prepare text corpora for training: filtering, deduplication, mixing, encoding."""
