"""DataFrame transformations that depend on schemas, not storage paths."""
