"""Preparing text and vector corpora for language-model training.

Each module holds one operator, a function from DataFrames to a DataFrame:
duplicate removal, near-duplicate groups, quality and language-model scores,
token files, packing, mixing and vector search.  ``queries`` applies them to a
folder of tables.
"""
