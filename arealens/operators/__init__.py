"""Generic DataFrame operators with no housing-specific logic.

Statistical operators take the grouping columns as ``by`` and return one tidy DataFrame for all
groups. NaN and infinite values are treated as missing. Where row order matters, ``id_col`` names a
unique integer column that defines it. No operator collects a whole group into a single task.
"""
