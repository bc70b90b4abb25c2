"""streetwise: address conflation and batch geocoding on Apache Spark.

Address points, OpenStreetMap extracts and a register of street renamings are
combined into a searchable gazetteer; free-text requests are resolved against
it in bulk.  Every operator is a ``DataFrame -> DataFrame`` transformation made
of Spark's own expressions, so Catalyst plans it and the work spreads over the
cluster.
"""

__version__ = "0.1.0"
