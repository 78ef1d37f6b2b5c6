"""LLM training data preparation: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package.
"""
