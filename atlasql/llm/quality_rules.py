"""Quality rules with thresholds that adapt to each language and source.

Two rules are fixed: a text needs ten words, and at most a fifth of its words
may lie in repeated five-word windows.  The others compare a text's share of
symbols, share of repeated lines and mean word length with texts of the same
language and source.  Each group's measures go into a quantile sketch (KLL);
small groups are judged by the merged sketch of their language, or of the
whole corpus.  A measure is odd beyond the upper quartile plus ``FENCE``
times the quartile range, plus a small slack, so a group of clean texts loses
none of them merely for being its highest.

Built-in expressions only.  Texts stay in one row: repeated windows are found
by sorting (hash, position) pairs inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasql.llm.storage import stored
from atlasql.llm.words import bound, words_of

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
FENCE = 3.0
# Texts at which a group's own thresholds weigh as much as those of all texts around it.
EVEN_TEXTS = 10
# Measures and their slack: symbols per character, repeated lines per line,
# characters per word.
SLACK = {"symbol_share": 0.02, "dup_line_share": 0.3, "word_length": 3.0}
# Bits of a packed pair that hold the position: texts of up to 2^26 words.
POSITION_BITS = 26


def _repeated_words(words: Column) -> Column:
    """Words in five-word windows found twice or more, the first included."""

    def windows(hashes: Column) -> Column:
        ends = F.size(hashes) - (WINDOW - 1)
        return F.transform(
            F.when(ends > 0, F.slice(hashes, 1, ends)).otherwise(F.array().cast("array<bigint>")),
            lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, WINDOW))),
        )

    def repeated(w: Column) -> Column:
        mask = (1 << POSITION_BITS) - 1
        packed = F.transform(w, lambda h, i: h.bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long")))
        place = lambda p: p.bitwiseAND(F.lit(mask)).cast("int")

        def starts(s: Column) -> Column:
            alike = lambda p, q: F.coalesce(F.shiftright(p, POSITION_BITS) == F.shiftright(q, POSITION_BITS), F.lit(False))
            same = lambda p, q: alike(p, q) & (F.get(w, place(p)) == F.get(w, place(q)))
            twice = F.filter(s, lambda p, i: same(p, F.get(s, i - 1)) | same(p, F.get(s, i + 1)))
            return F.sort_array(F.transform(twice, place))

        return bound(F.sort_array(packed), lambda s: bound(starts(s), covered))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bound(hashes, lambda h: bound(windows(h), repeated)).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of a text that need no comparison; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = lambda w: F.struct(F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), _repeated_words(w).alias("repeated"))
    return {
        "words": bound(words_of(text), words),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "lines": bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))),
    }


def _own_weight(texts: str) -> Column:
    return F.col(texts) / (F.col(texts) + EVEN_TEXTS)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(<id_col>, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept)`` for each row of ``docs``.

    A null text has no words and fails; null languages and sources are groups
    of their own; repeated rows get equal verdicts."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), *(c.alias(n) for n, c in text_measures(F.col(text_col)).items()))
    rows = rows.select(
        "id",
        "lang",
        "source",
        F.col("words.n").alias("n_words"),
        F.col("words.chars").alias("word_chars"),
        "n_symbols",
        F.col("lines.repeated").alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"),
        F.col("lines.n").alias("n_lines"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed), "quality-measures")
    measures = {
        "symbol_share": F.col("n_symbols") / F.col("word_chars"),
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "word_length": F.col("word_chars") / F.col("n_words"),
    }
    judged = rows.where("not base_failed").select("lang", "source", *(c.alias(n) for n, c in measures.items()))
    groups = judged.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in measures))
    groups = stored(groups, "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        sums = (F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in measures))
        return groups.groupBy(*keys).agg(*sums)

    level = lambda df, name: df.select(*(F.col(k).alias(f"{name}_{k}") for k in df.columns))
    by_lang, overall = level(merged("lang"), "lang"), level(merged(), "all")
    cuts = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_lang"))).join(overall, F.lit(True))
    for m, slack in SLACK.items():
        cut = F.lit(0.0)
        for sketch, weight in ((f"all_{m}", F.lit(1.0)), (f"lang_{m}", _own_weight("lang_n")), (m, _own_weight("n"))):
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            cut = weight * (high + FENCE * (high - low) + slack) + (1 - weight) * cut
        cuts = cuts.withColumn(f"{m}_cut", cut)
    cuts = cuts.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(f"{m}_cut" for m in measures))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    within = F.lit(True)
    for m, value in measures.items():
        within = within & F.coalesce(value <= F.col(f"{m}_cut"), F.lit(True))
    return rows.join(cuts, same, "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & within).alias("kept")
    )
