"""Delimited text input with a declared schema.

Text never has its schema inferred: inference costs a full extra pass over
the files and guesses types per file, so two files can disagree.  A declared
schema makes every executor read the same types from the first byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a delimited shape row: a label, a free-text point that is kept as
# text, a polygon as well-known text, and the row's point as two texts.
SHAPE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("point_text", T.StringType()),
        T.StructField("polygon_text", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = ",",
    timestamp_format: str | None = None,
    escape: str = "\\",
) -> DataFrame:
    """Read headerless delimited text with a declared schema.

    Malformed fields become null rather than failing the job.  A separator
    that is also the minus sign (``-``) splits unquoted negative numbers;
    quote such values or choose another separator.  ``escape`` precedes a quote
    inside a quoted value; ``"`` reads doubled quotes."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", "false").option("mode", "PERMISSIVE").option("escape", escape)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def read_shape_rows(spark: SparkSession, path: str) -> DataFrame:
    """Shape rows stored as Parquet, read with the declared all-text schema."""
    return spark.read.schema(SHAPE_ROW_SCHEMA).parquet(path)
