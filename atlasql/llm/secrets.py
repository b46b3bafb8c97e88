"""Secrets in text: known forms, and strings that look drawn at random.

Three forms are always reported: a value assigned to a password-like name, an
access key id, and a long run of hexadecimal digits.  Other strings of 20 or
more characters that mix letters and digits are judged by a battery of
randomness tests for the encoding they seem to have (hexadecimal, base 32,
base 62 or base 64): a chi-squared test of an even use of the alphabet, a
runs test about the middle of the alphabet, and the serial correlation of
neighbours.  The weakest of the three p-values is a string's score.

How often ordinary text reaches a score depends on its length, so words of 12
or more letters, which are text for certain, are scored the same way.  Their
histogram gives each string the share of text, no longer than itself, that
scores as high, and the Benjamini-Hochberg rule over all strings of the corpus picks the
scores that keep the expected share of false finds under ``false_share``.
Both histograms have a fixed size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasql.llm.storage import stored
from atlasql.llm.workers import gives_memory_back, share_library

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_-]{12,}")
PLAIN_LENGTH, RANDOM_LENGTH = 12, 20
SCORES, LENGTHS = 40, 32
REMEMBERED_LENGTH = 64

BASE16 = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the forms that need no test, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def alphabet(word: str) -> str:
    """The smallest usual encoding that has all characters of ``word``."""
    letters = set(word)
    if letters <= set(BASE16) or letters <= set(BASE16.upper()):
        return BASE16
    return next((a for a in (BASE32, BASE62) if letters <= set(a)), BASE64)


def randomness(word: str) -> float:
    """The least p-value of the battery: near 0 for text, evenly spread over
    0 to 1 for strings drawn evenly from their alphabet.  Short strings are
    remembered, as they come again and take little room."""
    return _remembered(word) if len(word) <= REMEMBERED_LENGTH else _randomness(word)


def _randomness(word: str) -> float:
    letters = alphabet(word)
    word = word.lower() if letters is BASE16 else word.replace("-", "+").replace("_", "/") if letters is BASE64 else word
    at, n, k = [letters.index(c) for c in word], len(word), len(letters)
    counts = [0] * k
    for i in at:
        counts[i] += 1
    chi = sum(c * c for c in counts) * k / n - n
    # Wilson and Hilferty: the cube root of a chi-squared value is near normal
    z = ((max(chi, 0) / (k - 1)) ** (1 / 3) - (1 - 2 / (9 * (k - 1)))) / math.sqrt(2 / (9 * (k - 1)))
    even = 0.5 * math.erfc(z / math.sqrt(2))
    high = [i >= k / 2 for i in at]
    a = sum(high)
    b = n - a
    if not a or not b:
        return 0.0
    runs = 1 + sum(x != y for x, y in zip(high, high[1:]))
    mean = 1 + 2 * a * b / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    run = math.erfc(abs(runs - mean) / math.sqrt(2 * spread)) if spread > 0 else 0.0
    middle = sum(at) / n
    power = sum((i - middle) ** 2 for i in at)
    serial = sum((x - middle) * (y - middle) for x, y in zip(at, at[1:])) / power if power else 1.0
    return min(even, run, math.erfc(abs(serial + 1 / n) * math.sqrt(n / 2)))


_remembered = lru_cache(maxsize=1 << 16)(_randomness)


def _candidates(text: str, known: list[tuple[int, int, str]]) -> tuple[list[tuple[int, int, int]], dict[int, int]]:
    """Strings to judge as ``(start, end, cell)``, and how many plain words
    fall in each cell.  A cell is a length class and a score class."""
    found, plain, taken = [], {}, iter(known)
    span = next(taken, None)
    for m in LONG.finditer(text):
        start, end = m.span()
        word = m[0]
        letters = word.isalpha()
        if not letters:
            if end - start < RANDOM_LENGTH or not (any(map(str.isdigit, word)) and any(map(str.isalpha, word))):
                continue
            while span and span[1] <= start:
                span = next(taken, None)
            if span and span[0] < end:
                continue
        # a word of one case fails the runs test outright
        score = 0 if letters and (word.islower() or word.isupper()) else min(int(randomness(word) * SCORES), SCORES - 1)
        cell = min(end - start - PLAIN_LENGTH, LENGTHS - 1) * SCORES + score
        if letters:
            plain[cell] = plain.get(cell, 0) + 1
        else:
            found.append((start, end, cell))
    return found, plain


@gives_memory_back
def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {k: i for i, k in enumerate(KINDS)}
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("cell", pa.int32())]))
    for batch in batches:
        spans, cells = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            known = known_forms(text)
            found, plain = _candidates(text, known)
            spans.append([{"start": s, "end": e, "kind": kinds[k], "cell": -1} for s, e, k in known] + [{"start": s, "end": e, "kind": 3, "cell": c} for s, e, c in found])
            cells.append(list(plain.items()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span), pa.array(cells, pa.map_(pa.int32(), pa.int64()))], ["id", "spans", "plain"])


def false_find_cells(found: dict[int, int], plain: dict[int, int], false_share: float) -> list[int]:
    """Cells whose strings are reported: those up to the largest p-value p with
    p * strings <= false_share * strings with a p-value of at most p."""
    p, shorter = {}, [0] * SCORES
    for length in range(LENGTHS):
        shorter = [n + plain.get(length * SCORES + s, 0) for s, n in enumerate(shorter)]
        for score in range(SCORES):
            p[length * SCORES + score] = (1 + sum(shorter[score:])) / (1 + sum(shorter))
    tested, so_far, limit = sum(found.values()), 0, -1.0
    for value in sorted({p[c] for c in found}):
        so_far += sum(n for c, n in found.items() if p[c] == value)
        if value * tested <= false_share * so_far:
            limit = value
    return [c for c in found if p[c] <= limit]


def _scanned(rows: DataFrame) -> DataFrame:
    """Known spans, strings to judge and plain-word counts of each row."""
    share_library(rows.sparkSession)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<start: int, end: int, kind: int, cell: int>>, plain map<int, bigint>"
    return stored(rows.mapInArrow(_scan, schema), "secret-candidates")


def _reported_cells(seen: DataFrame, false_share: float) -> list[int]:
    found = seen.select(F.explode("spans.cell").alias("cell")).where("cell >= 0").groupBy("cell").count()
    plain = seen.select(F.explode("plain").alias("cell", "n")).groupBy("cell").agg(F.sum("n").alias("count"))
    # at most LENGTHS * SCORES rows each
    return false_find_cells(*({r["cell"]: r["count"] for r in t.collect()} for t in (found, plain)), false_share)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """``(<id_col>, spans)`` for each row: an array of ``(start, end, kind)`` in
    code points, end exclusive, ordered by start and then by ``KINDS``.  A null
    text counts as empty; repeated rows get equal spans."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    seen = _scanned(rows)
    reported = F.array(F.lit(-1), *map(F.lit, _reported_cells(seen, false_share)))
    spans = F.filter("spans", lambda s: F.array_contains(reported, s["cell"]))
    names = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("rank"), s["end"].alias("end"))))
    spans = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["rank"]).alias("kind")))
    return seen.select(F.col("id").alias(id_col), spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]", false_share: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; other
    columns and all rows stay.  Judged by the same corpus-wide rule as
    ``find_secrets``, without a join back to the texts."""
    chosen = _reported_cells(_scanned(docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))), false_share)
    return docs.mapInArrow(_mask_chosen(docs.columns.index(text_col), frozenset(chosen), mark), docs.schema)


def _mask_chosen(at: int, chosen: frozenset[int], mark: str):
    def masked(text: str | None) -> str | None:
        if not text:
            return text
        known = known_forms(text)
        spans = sorted([s[:2] for s in known] + [(s, e) for s, e, c in _candidates(text, known)[0] if c in chosen])
        out, done = [], 0
        for start, end in spans:
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join(out) + text[done:]

    @gives_memory_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py()) for t in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], batch.schema.names)

    return run
