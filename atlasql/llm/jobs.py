"""The text operators applied to the tables of a catalog folder.

Each job takes a session and the folder with ``documents``, ``labels`` and
``pages``, and covers the whole table with the parameters used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasql.llm import (
    alignment,
    byte_bpe,
    language,
    mixing,
    ngram_join,
    passages,
    quality_ranking,
    quality_rules,
    secrets,
    token_files,
    url_filter,
)
from atlasql.sources.catalog import load_table, work_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """The file ``name`` in ``tokenizer_dir``, by default the folder named by
    the environment variable TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The rank file of the byte-level tokenizer."""
    return tokenizer_path(RANKS_FILE, tokenizer_dir)


def near_copies(spark: SparkSession, catalog: str) -> DataFrame:
    """Components of documents whose four-word shingles agree by 85% or more."""
    return ngram_join.near_copies(load_table(spark, catalog, "documents"), words=4, threshold=0.85)


def source_mix(spark: SparkSession, catalog: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mixing.mixing_plan(load_table(spark, catalog, "documents"))


def document_languages(spark: SparkSession, catalog: str) -> DataFrame:
    """Each document's language, from its text, its declared language and its source."""
    return language.identified(load_table(spark, catalog, "documents"))


def document_quality(spark: SparkSession, catalog: str) -> DataFrame:
    """Each document's quality score.  A fifth of the documents, by a checksum
    of the id, is held out: their labels are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = load_table(spark, catalog, "labels").where(~held_out)
    scores = quality_ranking.quality_scores(load_table(spark, catalog, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, catalog: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return quality_rules.quality_verdicts(load_table(spark, catalog, "documents"))


def repeated_passages(spark: SparkSession, catalog: str) -> DataFrame:
    """Passages of 50 or more words that stand in several documents."""
    return passages.repeated_passages(load_table(spark, catalog, "documents"))


def judged_urls(spark: SparkSession, catalog: str) -> DataFrame:
    """Each page's host, path, matching rule and verdict."""
    return url_filter.judged_urls(load_table(spark, catalog, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, catalog: str) -> DataFrame:
    """Token counts and digests of each document's ids and decoded bytes."""
    return byte_bpe.round_trip(load_table(spark, catalog, "documents"), ranks_path())


def document_secrets(spark: SparkSession, catalog: str) -> DataFrame:
    """Secrets found in each document, counted by form and listed."""
    found = secrets.find_secrets(load_table(spark, catalog, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(of_kind, ("assign", "access", "hex")),
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, catalog: str) -> DataFrame:
    """Where each document's ids lie in the token stream of the corpus, with
    their checksum, read back from the files that hold them."""
    path = work_folder(spark, "token-files")
    token_files.write_token_files(load_table(spark, catalog, "documents"), tokenizer_path("word_bpe_49k.json"), path, end_id=2)
    return token_files.checksums(token_files.read_token_files(spark, path))


def aligned_tokens(spark: SparkSession, catalog: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document and corpus-wide."""
    docs = load_table(spark, catalog, "documents")
    return alignment.aligned_corpus(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
