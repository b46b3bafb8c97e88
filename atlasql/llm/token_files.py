"""Token ids of a corpus as ORC files, in the order of the documents' ids.

Each file holds a range of ids, sorted, so its stripes do too.  The columns
``doc_id``, ``part``, ``at`` and ``n_tokens`` and the ids themselves are stored
with ORC's integer run-length encoding.  Stripes carry row indexes and Bloom
filters on ``doc_id``: a reader that wants some documents skips files, stripes
and row groups by metadata, and Spark reads the stripes of a large file in
parallel.

Beside the ids lies a small table with one row for each file: where its ids
start in the token stream of the whole corpus.

Rows: a null text counts as empty, so it holds the end id alone; rows without
an id come first; rows that repeat an id all stay, in the order they were read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlasql.llm.word_cache import WordCache
from atlasql.llm.workers import share_library, without_collections

ROWS_PER_INDEX = 1000
FILE_SCHEMA = "doc_id long, part int, at long, n_tokens int, token_ids array<int>"
PART_SCHEMA = "part int, first_id long, last_id long, start long, n_tokens long"
# Texts tokenised before their ids are handed on.
_STEP = 256


def _tokenised(definition, end_id: int):
    """Sorted ``(doc_id, part, text)`` to rows of the files."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, at = WordCache(definition.value), 0
        with without_collections():
            for batch in batches:
                for row in range(0, batch.num_rows, _STEP):
                    part = batch.slice(row, _STEP)
                    ids = [words.encode(t.as_py() or "") + end for t in part.column(2)]
                    sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                    bounds = np.concatenate([[0], np.cumsum(sizes)])
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), pa.array(at + bounds[:-1]), pa.array(sizes, pa.int32()), lists],
                        ["doc_id", "part", "at", "n_tokens", "token_ids"],
                    )
                    at += int(bounds[-1])

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise whole texts and write them under the new folder ``path``, each
    closed by ``end_id``.  ``tokenizer_path`` is a tokenizer definition (JSON)
    that the submitting process can open; see ``WordCache`` for those that fit."""
    spark = docs.sparkSession
    share_library(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    # texts are dealt out before they are tokenised, as Spark reads its input
    # twice to find the ranges; the place in the input splits a repeated id
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("place", F.monotonically_increasing_id())
    dealt = texts.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place")
    rows = dealt.select("doc_id", F.spark_partition_id().alias("part"), "text").mapInArrow(_tokenised(definition, end_id), FILE_SCHEMA)
    rows.write.options(
        **{"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": str(ROWS_PER_INDEX), "compression": "zstd"}
    ).orc(f"{path}/ids")
    stored = spark.read.schema(FILE_SCHEMA).orc(f"{path}/ids")
    parts = stored.groupBy("part").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("start", F.coalesce(before, F.lit(0)))
    parts.select("part", "first_id", "last_id", "start", "n_tokens").coalesce(1).write.orc(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, token_ids)`` of the files under ``path``;
    ``start`` counts the ids of all documents before.  A filter on ``doc_id``
    reaches the files' indexes and Bloom filters."""
    parts = spark.read.schema(PART_SCHEMA).orc(f"{path}/parts").select("part", "start")
    ids = spark.read.schema(FILE_SCHEMA).orc(f"{path}/ids")
    # one small row for each file
    located = ids.join(F.broadcast(parts), "part")
    return located.select("doc_id", (F.col("start") + F.col("at")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "token_ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def checksums(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of a result of
    ``read_token_files``: the CRC-32 of each document's ids as little-endian
    unsigned 32-bit integers, to compare copies of a corpus."""
    share_library(tokens.sparkSession)
    rows = tokens.select("doc_id", "start", "n_tokens", "token_ids")
    return rows.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
