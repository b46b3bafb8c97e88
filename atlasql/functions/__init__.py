"""Column expressions: geohash cells, geometries, day labels and spatial SQL functions."""
