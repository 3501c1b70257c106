"""General-purpose DataFrame transformations with caller-specified column names."""
