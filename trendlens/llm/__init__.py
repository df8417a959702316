"""Operators for preparing text corpora: deduplication, decontamination, language, privacy, tokens, search."""
