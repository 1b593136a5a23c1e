"""Text preprocessing for language-model training: filtering, deduplication, redaction and packing.

Nothing else in casetally depends on this package.
"""
