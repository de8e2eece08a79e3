"""Preparing text for training language models: filters, deduplication, extraction, packing."""
