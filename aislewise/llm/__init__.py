"""LLM training data preparation: filtering, deduplication, tokenization, chat formatting and web archive processing.

Nothing else in the library depends on this package.
"""
