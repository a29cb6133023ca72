"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame out) and a thin query that applies it to the tables of a folder.
"""
