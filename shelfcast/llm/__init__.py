"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Operators take and return DataFrames. `queries` applies each one to a directory of tables.
"""
