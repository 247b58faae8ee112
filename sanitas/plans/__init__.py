"""The queries, each a function of (spark, warehouse root) returning a lazy DataFrame."""
