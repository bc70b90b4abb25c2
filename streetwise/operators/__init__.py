"""DataFrame operators of the conflation pipeline and of bulk search."""
