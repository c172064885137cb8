"""Training data preparation for language models: filtering, deduplication, mixing, chat formatting and packing.

Nothing else in the library imports this package.
"""
