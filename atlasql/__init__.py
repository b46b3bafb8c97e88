"""atlasql: spatio-temporal event analytics on Spark DataFrames.

Point events carry a place (``geom``, a ``struct<x: double, y: double>`` of
longitude and latitude in degrees) and a time (``dtg``, a UTC instant).  The
library selects them by box, polygon and period, counts them in total, per
day and per geohash cell, builds geometries from delimited text, ingests raw
export lines into a feature table laid out by month, and runs the same
selections continuously with Structured Streaming.  Every operator is a plain
DataFrame transformation made of built-in Spark expressions, so Catalyst can
push filters into the Parquet scan and keep the work inside whole-stage code
generation.
"""

__version__ = "0.1.0"
