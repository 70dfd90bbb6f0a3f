"""Preparing training text: deduplication, quality, sharding, tokens, mixing and scoring."""
