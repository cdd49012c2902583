"""DataFrame transformations that build the fact tables, marts and analyses of police records."""
