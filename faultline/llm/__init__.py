"""Corpus preparation for language-model training: cleaning, deduplication,
privacy, tokenisation and packing of document tables."""
