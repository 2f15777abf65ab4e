"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack.

Nothing else in the library depends on this package. Operators that add columns to a DataFrame
preserve all rows, including duplicates, and overwrite existing columns with the same names.
"""
