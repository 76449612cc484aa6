"""Preparing text corpora, chat logs and embeddings for training language models.

Each module holds one operator with its own general interface, and the thin
query that applies it to the standard tables. Nothing else in the library
imports this package.
"""
