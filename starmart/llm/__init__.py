"""Corpus preparation for language-model training: cleaning, deduplication,
classification, tokenisation and packing of document tables."""
