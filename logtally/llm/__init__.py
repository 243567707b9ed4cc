"""Operators that prepare text corpora for training language models.

They filter, deduplicate, tokenize, pack and store documents, search embeddings and format
conversations. Each reads only the columns it needs, so extra columns never cause name collisions.
"""
