"""Operators that prepare training text for language models: scans, deduplication,
formatting, tokenizing, packing, extraction and classification."""
