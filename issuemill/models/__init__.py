"""DataFrame transformations that define the data model: typed silver records, the star schema and its marts."""
