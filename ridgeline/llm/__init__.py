"""Preparing training text at scale: deduplication, filtering, tokenizing,
packing and sharding of document tables."""
