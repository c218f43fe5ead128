"""Preparing text corpora for language-model training: language, duplicates, leaks, mixing, shards, tokens."""
