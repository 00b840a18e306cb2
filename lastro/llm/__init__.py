"""Operators that prepare text, web pages and embeddings for training language models.

Nothing else in Lastro depends on this package. Its README describes the operators.
"""
