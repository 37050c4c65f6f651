"""DataFrame transformations. None of them writes to a table or the mirror."""
