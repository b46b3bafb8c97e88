"""Literal query parameters used across the library.

The standard workloads select point events in one box during one period
(the reference box and period), inside one square polygon, and inside one
quadrant through spatial SQL.
"""

from __future__ import annotations

from datetime import datetime, timezone

# The reference box (xmin, ymin, xmax, ymax), edges included when used as a bbox filter.
REFERENCE_BOX = (-80.0, 35.0, -79.0, 36.0)

# The reference period, both ends excluded ("during"), in UTC.
REFERENCE_PERIOD = (
    datetime(2018, 1, 20, 0, 0, 0, tzinfo=timezone.utc),
    datetime(2019, 1, 31, 12, 0, 0, tzinfo=timezone.utc),
)

# The square polygon of the polygon-count workload, and the quadrant of the SQL workload.
SQUARE_WKT = "POLYGON((0 0, 0 90, 90 90, 90 0, 0 0))"
SQUARE_BOX = (0.0, 0.0, 90.0, 90.0)
QUADRANT_BOX = (0.0, 0.0, 180.0, 90.0)

# The square ring around the reference box: a shell with the box as its hole.
RING_AROUND_BOX_WKT = (
    "POLYGON((-82 33,-76 33,-76 37,-82 37,-82 33),"
    "(-80 35,-79 35,-79 36,-80 36,-80 35))"
)

# Geohash base-32 alphabet, five bits per character, most significant first.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Default column names of a feature table.
GEOM = "geom"
DTG = "dtg"
FID = "fid"
