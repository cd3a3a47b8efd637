"""Training-data preparation for language models: cleaning, deduplication, mixing, encoding and search.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder. Nothing outside this subpackage imports it.
"""
