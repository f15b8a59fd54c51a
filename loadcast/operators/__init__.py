"""DataFrame transformations that operate on any number of series at once."""
