"""placeweave: point-of-interest and mobility analytics on Spark.

The library turns RDF N-Triples into tables of places, merges and cuts those
graphs, clusters places by their category sets, scores clusterings, mines stay
points from user visits and rates candidate business sites by their
neighbourhood.  Every operator is a function from DataFrames to a DataFrame
built on Spark SQL and Spark ML, so the work stays distributed end to end.

Layout:

* ``sources``   - readers and writers: N-Triples text, graph tables, clustering
                  documents, CSV exports.
* ``functions`` - column expressions shared by the operators (term parsing,
                  haversine distance, grid cells, labels).
* ``operators`` - the relational building blocks (POIs, spatial joins,
                  mobility, similarity, encoders, clustering, evaluation).
* ``plans``     - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming ingestion of visit files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
