"""Preparing text corpora for training language models: filters, dedup, mixing, sharding."""
