"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from atlasql.sources.catalog import work_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back:
    later steps start from those files, also after an executor is lost."""
    spark = df.sparkSession
    path = work_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
