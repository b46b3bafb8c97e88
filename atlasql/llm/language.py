"""Language identification from several kinds of evidence.

For each language the evidence adds up as logarithms:

* the text, by letter trigrams.  Their counts per language come from all texts
  that declare one;
* the declared (markup) language and the address suffix, by how often texts of
  each language carry them;
* the host, by the languages of its texts, smoothed with those of its suffix,
  which are smoothed with those of the corpus.

The last three are counts over all rows, by what the text alone suggests, so a
wrong declaration counts for as little as declarations in the corpus deserve.
One more candidate, ``und``, stands for text in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasql.llm.hashing import text_blocks
from atlasql.llm.storage import stored
from atlasql.llm.workers import gives_memory_back, share_library

# The two-letter language codes of ISO 639-1.
CODES = frozenset(
    """
    aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es
    et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki
    kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no
    nr nv ny oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te
    tg th ti tk tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
    """.split()
)
CELLS = 1 << 15
# Neighbouring trigrams share letters; each counts for a third.
TEMPER = 1 / 3
HOST_WEIGHT, UNKNOWN = 10.0, 1e-4

_LETTER = np.full(256, 0x20, dtype=np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(cell, text)`` of each letter trigram; at most one of its three places
    is a space."""
    x = _LETTER[data]
    if len(x) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank = (x == 0x20).astype(np.uint8)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = (blank[:-2] + blank[1:-1] + blank[2:] <= 1) & (text[:-2] == text[2:])
    code = (x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:])[keep] * np.uint32(2654435761)
    return (code >> np.uint32(17)).astype(np.int64), text[:-2][keep]


def _counts(languages: tuple[str, ...]):
    @gives_memory_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), CELLS), dtype=np.int64)
        for batch in batches:
            declared = np.array([languages.index(d) if d in languages else -1 for d in batch.column(1).to_pylist()])
            for row, data, offsets in text_blocks(batch.column(0)):
                cell, text = _trigrams(data, offsets)
                of = declared[row + text]
                total += np.bincount(of[of >= 0] * CELLS + cell[of >= 0], minlength=total.size).reshape(total.shape)
        lang, cell = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(cell), pa.array(total[lang, cell])], ["lang", "cell", "n"])

    return run


def trigram_model(texts: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-probabilities, a row per language and a last one for ``und``, from
    ``(text, declared)``.  Its size is fixed: languages times cells."""
    counted = texts.mapInArrow(_counts(languages), "lang long, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    counts = np.zeros((len(languages), CELLS))
    for part in counted.toArrow().to_batches():
        counts[part.column(0).to_numpy(), part.column(1).to_numpy()] = part.column(2).to_numpy()
    model = np.log((counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True))
    model[counts.sum(axis=1) == 0] = -1000  # no text to know the language by
    return np.vstack([model, np.full(CELLS, -np.log(CELLS))]).astype(np.float32)


def declared_languages(declared: DataFrame) -> tuple[str, ...]:
    """Every language that a row of the column ``declared`` names by its code."""
    named = declared.where(F.col("declared").isin(*CODES)).groupBy("declared").count()
    return tuple(sorted(r.declared for r in named.collect()))


def _scores(model):
    @gives_memory_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value
        for batch in batches:
            text_at = batch.schema.names.index("text")
            rest = [i for i in range(len(batch.schema.names)) if i != text_at]
            for row, data, offsets in text_blocks(batch.column(text_at)):
                cell, text = _trigrams(data, offsets)
                n = len(offsets) - 1
                sums = np.stack([np.bincount(text, weights=p[cell], minlength=n) for p in table], axis=1) * TEMPER
                scores = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), len(table)).cast(pa.list_(pa.float64()))
                part = batch.slice(row, n)
                grams = pa.array(np.bincount(text, minlength=n))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in rest), scores, grams], [*(batch.schema.names[i] for i in rest), "text_score", "trigrams"])

    return run


def identified(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str | None = "lang",
    host_col: str | None = "source",
    suffix_col: str | None = None,
    languages: tuple[str, ...] | None = None,
    least: float = 0.5,
) -> DataFrame:
    """``(<id_col>, language, confidence, accepted)`` for each row of ``docs``.

    ``languages`` are all whose two-letter codes the rows declare, unless given;
    a regional tag such as ``en-GB`` declares its language.  Evidence whose
    column is null, or not named, counts for nothing.  A text without letters
    has the language that the other evidence suggests, and is not accepted; nor
    is ``und``, or a language less certain than ``least``.  Where no text
    declares one of ``languages``, all are ``und``."""
    share_library(docs.sparkSession)
    named = lambda c: F.col(c).cast("string") if c else F.lit(None).cast("string")
    language = F.substring_index(F.translate(F.lower(F.trim(named(declared_col))), "_", "-"), "-", 1)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), language.alias("declared"), named(host_col).alias("host"), F.lower(named(suffix_col)).alias("suffix")
    )
    languages = declared_languages(rows.select("declared")) if languages is None else languages
    model = trigram_model(rows.select("text", "declared"), languages)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, declared string, host string, suffix string, text_score array<double>, trigrams long"
    scored = rows.mapInArrow(_scores(docs.sparkSession.sparkContext.broadcast(model)), schema)
    best = F.array_position("text_score", F.array_max("text_score")).cast("int") - 1
    scored = stored(scored.withColumn("guess", F.when(F.col("trigrams") > 0, best)), "language-scores")

    k = len(languages) + 1
    counts = scored.where("guess is not null").groupBy("declared", "suffix", "host", "guess").agg(F.count("*").alias("n"))
    counts = stored(counts, "language-counts")
    per_guess = [F.sum(F.when(F.col("guess") == i, F.col("n")).otherwise(0)).cast("double") for i in range(k)]
    seen = counts.agg(*per_guess).first()
    total = sum(x or 0.0 for x in seen)
    corpus = [((x or 0.0) + UNKNOWN * (total + 1)) / ((total + 1) * (1 + k * UNKNOWN)) for x in seen]
    corpus = F.array(*map(F.lit, corpus))

    def carried(column: str) -> DataFrame:
        """log P(value | language), up to what all languages share."""
        by_value = counts.where(F.col(column).isNotNull()).groupBy(column).agg(F.array(*per_guess).alias("of_value"))
        sizes = F.array(*(F.lit((x or 0.0) + 1.0) for x in seen))
        return by_value.select(F.col(column).alias(f"{column}_value"), F.zip_with("of_value", sizes, lambda n, of: F.log((n + 0.01) / of)).alias(f"{column}_score"))

    smooth = lambda own, parent: F.transform(
        F.zip_with(own, parent, lambda n, p: n + HOST_WEIGHT * p), lambda x: x / (F.aggregate(own, F.lit(0.0), lambda a, b: a + b) + HOST_WEIGHT)
    )
    suffixes = counts.groupBy("suffix").agg(F.array(*per_guess).alias("own")).select(F.col("suffix").alias("of_suffix"), smooth(F.col("own"), corpus).alias("suffix_share"))
    hosts = counts.where("host is not null").groupBy("host", "suffix").agg(F.array(*per_guess).alias("own"))
    hosts = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("of_suffix"))).select(
        F.col("host").alias("of_host"), F.col("suffix").alias("host_suffix"), F.transform(smooth(F.col("own"), F.col("suffix_share")), lambda x: F.log(x)).alias("host_score")
    )
    joined = (
        scored.join(carried("declared"), F.col("declared") == F.col("declared_value"), "left")
        .join(carried("suffix"), F.col("suffix") == F.col("suffix_value"), "left")
        .join(hosts, (F.col("host") == F.col("of_host")) & F.col("suffix").eqNullSafe(F.col("host_suffix")), "left")
    )
    score = F.zip_with("text_score", F.coalesce("host_score", F.transform(corpus, lambda x: F.log(x))), lambda a, b: a + b)
    for part in ("declared_score", "suffix_score"):
        score = F.zip_with(score, F.coalesce(F.col(part), F.array_repeat(F.lit(0.0), k)), lambda a, b: a + b)
    joined = joined.withColumn("score", score).withColumn("top", F.array_max("score"))
    confidence = 1 / F.aggregate(F.transform("score", lambda s: F.exp(s - F.col("top"))), F.lit(0.0), lambda a, b: a + b)
    names = F.array(*map(F.lit, (*languages, "und")))
    joined = joined.withColumn("language", F.element_at(names, F.array_position("score", F.col("top")).cast("int"))).withColumn("confidence", confidence)
    accepted = (F.col("trigrams") > 0) & (F.col("language") != "und") & (F.col("confidence") >= least)
    return joined.select(F.col("id").alias(id_col), "language", "confidence", accepted.alias("accepted"))


def accepted(docs: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """The rows of ``docs`` whose language is accepted; where rows share an id
    and one is rejected, all go."""
    own = "_".join(["rejected", *docs.columns])  # clashes with no column
    rejected = identified(docs, id_col, **columns).where("not accepted").select(F.col(id_col).alias(own)).distinct()
    return docs.join(stored(rejected, "language-rejected"), docs[id_col].eqNullSafe(F.col(own)), "left_anti")
