"""Named jobs: each takes a Spark session and a catalog folder and returns a DataFrame."""
