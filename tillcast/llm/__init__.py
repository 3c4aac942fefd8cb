"""Text preprocessing for LLM training: scanning, filtering, deduplication and packing.

Nothing else in the library depends on this subpackage. See ``corpus`` for edge-case handling.
"""
