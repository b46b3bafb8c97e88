"""A quality score learned from pairs of texts (Bradley-Terry ranking).

Of two labelled texts, the good one should score higher.  The score is linear
in measures of the text: letter case, digits, symbols, repetition, word and
line lengths.  Its weights minimise the logistic loss of the score difference
over random pairs of a good and a poor text, in which every labelled text takes part.  The cut lies at the score
quantile that matches the share of poor texts among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasql.llm.hashing import segment_sums, shingle_hashes, text_blocks, word_hashes
from atlasql.llm.storage import stored
from atlasql.llm.workers import share_library

# Labelled texts that are compared with one another, the fewest of the rarer
# label among them, and the opponents that each text meets.
GROUP_ROWS, LEAST_RARE, OPPONENTS = 4096, 64, 8
# Characters whose share of the text is a measure.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&<>@^~_=+/\\{}[]",
    "bar": b"|",
    "exclaim": b"!",
    "stop": b".?",
    "comma": b",;:",
    "line": b"\n",
}
MEASURES = [*CLASSES, "word_length", "word_count", "new_words", "new_runs"]
_KIND = np.full(256, len(CLASSES), dtype=np.int64)
for _i, _characters in enumerate(CLASSES.values()):
    _KIND[list(_characters)] = _i


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            n, k = len(offsets) - 1, len(CLASSES) + 1
            size = np.diff(offsets)
            text = np.repeat(np.arange(n), size)
            shares = np.bincount(text * k + _KIND[data], minlength=n * k).reshape(n, k)[:, :-1] / np.maximum(size, 1)[:, None]
            words, bounds, starts, ends = word_hashes(data, offsets)
            count = np.diff(bounds)
            length = segment_sums((ends - starts).astype(np.uint64), bounds) / np.maximum(count, 1)
            fresh = [np.log1p(_distinct(words, bounds)) - np.log1p(count)]
            runs, limits = shingle_hashes(words, bounds, 3)
            fresh.append(np.log1p(_distinct(runs, limits)) - np.log1p(np.diff(limits)))
            table = np.column_stack([np.sqrt(shares), np.log1p(length), np.log1p(count), *fresh])
            values = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), values], ["id", "measures"])


def _distinct(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(values[a:b])) for a, b in zip(bounds[:-1], bounds[1:])], dtype=float)


def _met(labelled: DataFrame, n_good: int, n_poor: int) -> DataFrame:
    """``(good, poor)``: the measures of labelled texts in groups of about
    ``GROUP_ROWS``.  Every text is in a group; those of the rarer label are in
    several where needed, so that each group has about ``LEAST_RARE`` or all of them."""
    groups = -(-(n_good + n_poor) // GROUP_ROWS)
    copies = min(groups, -(-LEAST_RARE * groups // min(n_good, n_poor)))
    steps = F.sequence(F.lit(0), F.when(F.col("label") == int(n_good <= n_poor), copies - 1).otherwise(0))
    group = F.pmod(F.xxhash64("id", "measures") + F.col("step"), F.lit(groups))
    placed = labelled.withColumn("step", F.explode(steps)).withColumn("group", group)
    sides = (F.array_sort(F.collect_list(F.when(F.col("label") == v, F.col("measures")))).alias(n) for v, n in ((1, "good"), (0, "poor")))
    return placed.groupBy("group").agg(*sides).drop("group")


def _slopes(weights: np.ndarray, spread: np.ndarray):
    """Groups to one row for each task: the number of pairs, and the sums of
    the loss's first and second derivatives."""
    k = len(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + k + k * k)
        for batch in batches:
            for sides in zip(*batch.columns):
                good, poor = (side.values.flatten().to_numpy().reshape(-1, k) / spread for side in sides)
                n, rng = max(len(good), len(poor)), np.random.default_rng(11)
                for _ in range(OPPONENTS if len(good) and len(poor) else 0):
                    gap = good[rng.permutation(np.arange(n) % len(good))] - poor[np.arange(n) % len(poor)]
                    p = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
                    total += np.concatenate([[n], -(p @ gap), ((gap * (p * (1 - p))[:, None]).T @ gap).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    return run


def _product(weights: np.ndarray) -> Column:
    products = F.zip_with("measures", F.array(*(F.lit(float(w)) for w in weights)), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda a, b: a + b)


def fit_ranking(labelled: DataFrame, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """``(weights, cut)`` from all rows of ``labelled`` (``id``, ``measures``,
    ``label``): Newton steps on the logistic loss of score differences, and the
    quantile of the scores below which the poor texts' share lies (its rank is
    exact up to 50,000 rows, then within a hundred-thousandth of them).  With
    one kind of label only, every text scores alike, on that label's side."""
    k = len(MEASURES)
    n_good, n_poor, *spread = labelled.agg(*(F.count_if(F.col("label") == v) for v in (1, 0)), *(F.stddev_pop(F.col("measures")[i]) for i in range(k))).first()
    if not n_good or not n_poor:
        return np.zeros(k), float(bool(n_poor)) - float(bool(n_good))
    spread = np.array([s if s >= 1e-9 else np.inf for s in spread])
    met, w = stored(_met(labelled, n_good, n_poor), "quality-pairs"), np.zeros(k)
    for _ in range(25):
        sums = np.sum([r[0] for r in met.mapInArrow(_slopes(w, spread), "sums array<double>").collect()], axis=0)
        gradient = sums[1 : k + 1] / sums[0] + penalty * w
        step = np.linalg.solve(sums[k + 1 :].reshape(k, k) / sums[0] + penalty * np.eye(k), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    n = n_good + n_poor
    beside = labelled.agg(F.percentile_approx(_product(w / spread), [(n_poor - 0.5) / n, (n_poor + 0.5) / n], 100_000)).first()[0]
    return w / spread, sum(beside) / 2


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    cut_score: float = 0.3,
) -> DataFrame:
    """``(<id_col>, score, predicted)`` for each row of ``docs``.

    ``score`` lies between 0 and 1, higher for better texts; texts above the
    learned cut have at least ``cut_score`` and are predicted 1.  The weights
    and the cut come from all rows of ``labels`` (``<id_col>``, ``<label_col>``
    0 or 1); null labels and ids are left out.  A null text counts as empty.  Without labels every text
    scores ``cut_score``."""
    share_library(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    measured = stored(rows.mapInArrow(_measure, f"id {kind}, measures array<double>"), "quality-features")
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label in (0, 1)")
    weights, cut = fit_ranking(stored(measured.join(usable, "id"), "quality-labels"))
    raw = _product(weights) - cut
    shift = float(np.log(cut_score / (1 - cut_score)))
    score = F.when(raw >= 0, F.greatest(F.lit(cut_score), 1 / (1 + F.exp(-(raw + shift))))).otherwise(1 / (1 + F.exp(-(raw + shift))))
    scored = measured.select(F.col("id").alias(id_col), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cut_score).cast("int"))
