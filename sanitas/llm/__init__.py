"""Operators that prepare text corpora for training language models: search, formatting, deduplication,
packing, filtering, mixing, sharding and extraction, each a function from DataFrames to a DataFrame."""
