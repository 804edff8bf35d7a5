"""Operators for preparing text corpora: scans, language, duplicates, tokens, vectors."""
