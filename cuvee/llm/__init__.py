"""Corpus operators for language-model training data: fingerprints, near-duplicate
removal, nearest neighbours, quality and language filters, chat formatting, URL lists,
mixing, tokenising and packing. Nothing else in the library imports this package."""
