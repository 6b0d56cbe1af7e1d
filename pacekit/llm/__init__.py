"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (an id column and a text
column): scoring, de-duplicating, decontaminating, scanning, counting, packing,
sharding. Every operator reads only the columns it is told to use, so extra
columns of the input never clash with what it adds.
"""
