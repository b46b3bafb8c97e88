"""A training mix in which each source has its target share of words.

Sizes are summed per source, targets follow from the weights, and a source's
repetition rate is its target over its size.  Each document is taken
floor(rate) times, plus once more with a probability equal to the fraction,
drawn from a hash of its id and text.  Of ``SEEDS`` such draws each source
keeps the one whose total comes nearest its target, so small sources come
close too.  Everything follows from the data: reruns take the same documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasql.llm.hashing import text_blocks, word_places
from atlasql.llm.storage import stored
from atlasql.llm.workers import gives_memory_back, share_library

SEEDS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources ordered by code point, null last, weigh ``weights`` in turn and
    share the sum of all sizes; a target stops at ``most`` times its source's
    size, and the excess goes to the others by weight.  That is one level L
    with target = min(cap, weight * L).  The table has one row per source, so
    its running sums fit one task."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    s = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    s = s.withColumn("full_at", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    up_to = everything.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    s = (
        s.withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("caps", F.sum("cap").over(up_to))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(up_to))
        .withColumn("full", F.col("caps") + F.col("full_at") * F.col("open") <= F.col("total"))
    )
    full_caps = F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    level = (F.col("total") - full_caps) / open_weight
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * level))
    return s.select("source", "source_size", target.alias("target"))


def _copies(seed: Column, key: Column, rate: Column | None = None) -> Column:
    """How often a row is taken: floor(rate), and once more where the draw of
    ``seed`` for ``key`` falls below the fraction."""
    rate = F.col("rate") if rate is None else rate
    draw = F.pmod(F.xxhash64(seed.cast("int"), key), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


@gives_memory_back
def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column, a text, becomes its number of words."""
    for batch in batches:
        counts = [np.diff(np.searchsorted(word_places(data, offsets)[0], offsets)) for _, data, offsets in text_blocks(batch.columns[-1])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(counts or [np.zeros(0, np.int64)]))], [*batch.schema.names[:-1], "size"])


def source_rates(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...], most: float) -> tuple[DataFrame, DataFrame]:
    """The rows ``(id, source, size, key)`` and the table ``(of, source_size,
    target, rate, seed)`` with one row per source."""
    share_library(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    rows = stored(rows.mapInArrow(_sizes, f"{kinds}, size long"), "mixing-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    targets = targets.withColumn("rate", rate).withColumnRenamed("source", "of")
    planned = rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
    totals = planned.groupBy("of").agg(
        F.first("target").alias("aim"), *(F.sum(F.col("size") * _copies(F.lit(s), F.col("key"))).alias(f"s{s}") for s in range(SEEDS))
    )
    off = (F.struct(F.abs(F.col(f"s{s}") - F.col("aim")).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS))
    seeds = totals.select(F.col("of").alias("same"), F.array_min(F.array(*off))["seed"].alias("seed"))
    return rows, stored(targets.join(seeds, F.col("of").eqNullSafe(F.col("same"))).drop("same"), "mixing-rates")


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3.0,
) -> DataFrame:
    """``(<id_col>, size, source_size, target, taken, copies)``, one row for
    each row of ``docs``: its words, its source's words and target, the words
    that the mix takes of it, and how often.

    A null text has no words; a null source is a source of its own; equal rows
    are drawn alike; where no text has words, nothing is taken."""
    rows, rates = source_rates(docs, id_col, text_col, source_col, weights, most)
    planned = rows.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", _copies(F.col("seed"), F.col("key")))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select(F.col("id").alias(id_col), "size", "source_size", "target", taken, "copies")


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3.0,
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the plan takes it, with
    the columns of ``docs``.  A row needs only its source's rate for that."""
    _, rates = source_rates(docs, id_col, text_col, source_col, weights, most)
    mix, copy = ("_".join([name, *docs.columns]) for name in ("mix", "copy"))  # clash with no column
    rates = rates.select(F.struct("of", "rate", "seed").alias(mix))
    rows = docs.join(rates, docs[source_col].eqNullSafe(F.col(mix)["of"]))
    copies = _copies(F.col(mix)["seed"], F.xxhash64(docs[id_col], docs[text_col]), F.col(mix)["rate"])
    return rows.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies))).select(*(docs[c] for c in docs.columns))
