"""Operators for building language-model training data: tokens, duplicates, search, shards, packing."""
