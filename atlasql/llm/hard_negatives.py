"""Hard negatives from embeddings, by exact integer scores.

Components become whole numbers, so a score is an exact inner product and ties
are real ties.  The products are computed in single precision all the same: in
a residue number system, one matrix product for each of a few small primes has
only sums that single precision holds exactly, and the Chinese remainder
theorem gives back the signed score.

Anchors are the query set; each meets all rows.  Anchors are dealt into groups
and rows into slots, and each (group, slot) is one unit of work: it holds its
anchors, streams its rows past them in blocks, and hands on no more than the
few best of each anchor.  A first pass finds each anchor's positives, a second
one the negatives whose scores lie in the window below each positive.

Rows: those without an id, a label or a vector take no part, nor do those with
a null or non-finite component or one beyond ``LARGEST`` after scaling (scores
would overflow).  Of rows that repeat an id the least stays.  A vector shorter
than others counts as if it ended in zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasql.llm.storage import stored
from atlasql.llm.workers import share_library

LARGEST = 1 << 20
GROUP_ANCHORS, SLOT_ROWS, BLOCK_ROWS = 4096, 8192, 1024
# Single precision holds whole numbers up to 2^24; sums stay under half of it.
EXACT = 1 << 23
# Components multiplied before sums are reduced again.
RUN = 256


class ResidueProducts:
    """Exact inner products of vectors of ``length`` whole numbers, for scores
    up to ``bound`` in size."""

    def __init__(self, length: int, bound: int):
        self.run = max(1, min(length, RUN))
        half = int((EXACT / self.run) ** 0.5)  # residues lie in [-half, half]
        self.primes, self.modulus, candidate = [], 1, 2 * half + 1
        while self.modulus <= 2 * bound + 1:
            if all(candidate % k for k in range(2, int(candidate**0.5) + 1)):
                self.primes.append(candidate)
                self.modulus *= candidate
            candidate -= 1

    def residues(self, vectors: np.ndarray) -> list[np.ndarray]:
        """A matrix of whole numbers as one of small residues for each prime."""
        return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in self.primes]

    def scores(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Inner products of all rows of ``left`` with all of ``right``."""
        total, scale = None, 1
        for p, a, b in zip(self.primes, left, right):
            rest = np.zeros((len(a), len(b)), dtype=np.int64)
            for k in range(0, a.shape[1], self.run):
                rest += (a[:, k : k + self.run] @ b[:, k : k + self.run].T).astype(np.int64)
            if total is None:
                total = rest % p
            else:  # the next digit in mixed radix
                total += (rest - total) % p * pow(scale, -1, p) % p * scale
            scale *= p
        return np.where(total > self.modulus // 2, total - self.modulus, total)


def _whole_numbers(scale: float):
    """``(id, label, vector)`` to those that take part, with the components as
    packed 32-bit integers, their number and their squared length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            sizes = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], dtype=np.int64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            wrong = np.concatenate([[0], np.cumsum(~(np.abs(values) <= LARGEST))])
            good = (wrong[bounds[1:]] == wrong[bounds[:-1]]) & np.array(lists.is_valid())
            values = np.where(np.abs(values) <= LARGEST, values, 0).astype("<i4")
            squares = np.concatenate([[0], np.cumsum(values.astype(np.int64) ** 2)])
            packed = [values[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            columns = [*batch.columns[:2], pa.array(packed, pa.binary()), pa.array(sizes), pa.array(squares[bounds[1:]] - squares[bounds[:-1]])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "length", "square"]).filter(pa.array(good))

    return run


def _unpacked(vectors: list[bytes], length: int) -> np.ndarray:
    out = np.zeros((len(vectors), length), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v) // 4] = np.frombuffer(v, dtype="<i4")
    return out


def _first(found: list[np.ndarray], n: int) -> list[np.ndarray]:
    """Of columns ``(group, score, id, ...)`` the rows that come first in each
    group: higher scores, then smaller ids."""
    order = np.lexsort((found[2], -found[1], found[0]))
    found = [c[order] for c in found]
    new = np.ones(len(order), dtype=bool)
    new[1:] = found[0][1:] != found[0][:-1]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return [c[place < n] for c in found]


def _positives(scores: np.ndarray, anchors: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Candidates ``(query, score, id)``: other rows of the anchor's label."""
    a, r = np.nonzero((anchors["label"][:, None] == labels) & (anchors["id"][:, None] != ids))
    return [a, scores[a, r], ids[r]]


def _negatives(least: Fraction):
    """Candidates of other labels for each positive of an anchor: those with a
    score between ``least`` of the positive's and all of it."""

    def choose(scores: np.ndarray, anchors: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        tops = anchors["tops"]
        # negative scores have no such window, so -1 fills up missing positives
        low = np.where(tops < 0, np.iinfo(np.int64).max // least.numerator, tops).min(axis=1) * least.numerator
        near = (scores <= tops.max(axis=1)[:, None]) & (least.denominator * scores >= low[:, None])
        a, r = np.nonzero(near & (anchors["label"][:, None] != labels))
        top, score = tops[a], scores[a, r]
        c, place = np.nonzero((score[:, None] <= top) & (least.denominator * score[:, None] >= least.numerator * top))
        return [a[c] * tops.shape[1] + place, score[c], ids[r[c]]]

    return choose


def _best(length: int, bound: int, n: int, queries: int, choose):
    """Sorted units of work to the first ``n`` rows for each query; an anchor
    has ``queries`` of them."""

    def prepared(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(parts)
        tops = [[*(t or []), *[-1] * queries][:queries] for t in table["tops"].to_pylist()]
        return {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "tops": np.array(tops, dtype=np.int64)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = ResidueProducts(length, bound)
        unit, waiting, anchors, left, best = None, [], None, None, None

        def result() -> pa.RecordBatch:
            query, score, row = best
            columns = anchors["id"][query // queries], (query % queries).astype(np.int32), row, score
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "place", "id", "score"])

        for batch in batches:
            keys = np.stack([batch["part"].to_numpy(), batch["slot"].to_numpy()], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if unit != (unit := tuple(keys[start].tolist())):
                    if anchors:
                        yield result()
                    waiting, anchors, best = [], None, [np.zeros(0, dtype=np.int64)] * 3
                stretch = batch.slice(start, end - start)
                waiting.append(stretch.filter(pc.invert(stretch["is_row"])))
                rows = stretch.filter(stretch["is_row"])
                if rows.num_rows and not anchors and any(w.num_rows for w in waiting):
                    anchors = prepared(waiting)
                    left = products.residues(_unpacked([v for w in waiting for v in w["vector"].to_pylist()], length))
                for at in range(0, rows.num_rows if anchors else 0, BLOCK_ROWS):
                    block = rows.slice(at, BLOCK_ROWS)
                    scores = products.scores(left, products.residues(_unpacked(block["vector"].to_pylist(), length)))
                    found = choose(scores, anchors, block["id"].to_numpy(), block["label"].to_numpy())
                    best = _first([np.concatenate(c) for c in zip(best, found)], n)
        if anchors:
            yield result()

    return run


def _matched(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], n: int, function) -> DataFrame:
    """``(anchor, place, id, score, rank)``: the first ``n`` rows for each query."""
    parts, slots = sizes
    key = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.select(key("id", parts).alias("part"), every(slots).alias("slot"), F.lit(False).alias("is_row"), "id", "label", "vector", "tops")
    right = rows.select(every(parts).alias("part"), key("id", slots).alias("slot"), F.lit(True).alias("is_row"), "id", "label", "vector", F.lit(None).alias("tops"))
    units = left.union(right).repartition("part", "slot").sortWithinPartitions("part", "slot", "is_row")
    found = units.mapInArrow(function, "anchor long, place int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame,
    anchor_every: int = 100,
    scale: float = 256,
    positives: int = 5,
    negatives: int = 5,
    least: float = 0.8,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``.  Rows whose id is divisible by ``anchor_every`` are
    anchors; a component ``x`` counts as ``floor(scale * x)``.  An anchor's
    positives are the ``positives`` rows of its own label that come first by
    score, then by id.  For each, the first ``negatives`` rows of other labels
    follow whose score is at most the positive's and at least ``least`` of it."""
    share_library(vectors.sparkSession)
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    given = given.where("id is not null and label is not null and vector is not null")
    whole = given.mapInArrow(_whole_numbers(scale), "id long, label long, vector binary, length long, square long")
    rows = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "length", "square")).alias("row"))
    rows = stored(rows.select("id", "row.*"), "negatives-vectors")
    is_anchor = F.col("id") % anchor_every == 0
    size = rows.agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors"), F.max("length").alias("length"), F.max("square").alias("square")).first()
    sizes = max(1, -(-size["anchors"] // GROUP_ANCHORS)), max(1, -(-size["n"] // SLOT_ROWS))
    length, bound, share = size["length"] or 0, size["square"] or 0, Fraction(str(least))

    anchors = rows.where(is_anchor)
    near = _matched(anchors.withColumn("tops", F.lit(None).cast("array<long>")), rows, sizes, positives, _best(length, bound, positives, 1, _positives))
    near = stored(near.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives-positives")
    tops = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"].alias("tops"))
    far = _matched(anchors.join(tops, "id"), rows, sizes, negatives, _best(length, bound, negatives, positives, _negatives(share)))
    return far.join(near, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
