"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers encode every text in full.  Byte offsets where tokens of both
end cut a text into groups; a token of one and a token of the other are linked
when their bytes overlap.  For each pair of ids the corpus tells in how many
documents it is linked, and so which partner is an id's most usual one.

Shared ends before tokens that both mark with a space split a text into short
windows of token ids, mostly words.  A window's groups and links follow from
its ids alone, so each distinct window is aligned once in a task.  A word behind
a single space is a window whatever stands around it, so it is tokenised once,
too, and then looked up.

Rows: a null or empty text has no tokens, nor has one that either tokenizer
changes (its tokens' bytes are then not those of the text).  Rows that repeat
an id or have none count as documents of their own.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasql.llm.storage import stored
from atlasql.llm.word_cache import WordCache
from atlasql.llm.workers import share_library, without_collections

# Characters of text aligned at once, and windows kept between such steps (about 150 MB).
STEP_CHARS, KEPT_WINDOWS = 1 << 20, 300_000
# Most pairs that are sent to every executor at once (about 50 MB).
BROADCAST_PAIRS = 1_000_000
TEXT_SCHEMA = "row long, id {}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a: int, b: int, n: int>>"


def byte_level_codes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes:
    visible Latin-1 characters stand for themselves, the others, in order, for
    the code points from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(words: WordCache) -> list[bytes]:
    """Bytes of each id of a byte-level tokenizer; special ids have none."""
    codes = byte_level_codes()
    out = [b""] * words.tokenizer.get_vocab_size()
    special = {t.content for t in words.tokenizer.get_added_tokens_decoder().values()}
    for token, i in words.tokenizer.get_vocab().items():
        if token not in special:
            out[i] = bytes(codes[c] for c in token)
    return out


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of each id of a piece model: U+2581 is a space, ``<0xHH>`` a byte."""
    return [
        bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]


class Side:
    """What alignment needs to know of a tokenizer's ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def spells(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == data


def ends_met(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each byte offset, how many of both sequences have a token end there."""
    met = np.zeros(ends_a[-1] + 1 if len(ends_a) else 1, dtype=np.int8)
    met[ends_a] = 1
    met[ends_b] += 1
    return met


class Windows:
    """Alignments of the windows met so far, found by their ids."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        # an id as text, with what may follow it
        self.ids = max(len(a.tokens), len(b.tokens))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[str] = []
        # of each window: tokens on both sides, groups
        self.sizes = array("q")
        # links of all windows in a row, as both ids in one number
        self.links, self.bounds = array("q"), array("q", [0])

    def cut(self, a: np.ndarray, b: np.ndarray) -> list[int]:
        """Numbers of the windows of a text with the ids ``a`` and ``b``."""
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        met = ends_met(ends_a, ends_b)
        # places after the tokens that end together
        shared_a, shared_b = np.flatnonzero(met[ends_a] == 2) + 1, np.flatnonzero(met[ends_b] == 2) + 1
        anchor = np.ones(len(shared_a), dtype=bool)
        anchor[:-1] = self.a.spaced[a[shared_a[:-1]]] & self.b.spaced[b[shared_b[:-1]]]
        cuts = [[0, *(4 * shared[anchor]).tolist()] for shared in (shared_a, shared_b)]
        parts = (map(ids.tobytes().__getitem__, map(slice, cut, cut[1:])) for ids, cut in zip((a, b), cuts))
        return list(map(self.number, *parts))

    def number(self, a: bytes, b: bytes) -> int:
        """The number of the window with these ids."""
        return self.numbers.setdefault((a, b), len(self.numbers))

    def align(self) -> None:
        """Align the windows met since the last call, all at once: each starts
        and ends where both sides do."""
        fresh = list(islice(self.numbers, len(self.groups), None))
        if not fresh:
            return
        a, b = (np.frombuffer(b"".join(side), dtype=np.uint32).astype(np.int64) for side in zip(*fresh))
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        tokens = np.cumsum([(len(x) // 4, len(y) // 4) for x, y in fresh], axis=0)
        ends = ends_a[tokens[:, 0] - 1]
        met = ends_met(ends_a, ends_b)
        # between neighbouring ends lie bytes of one token on each side: a link
        cuts = np.flatnonzero(met)
        links = a[np.searchsorted(ends_a, cuts)] << 32 | b[np.searchsorted(ends_b, cuts)]
        self.bounds.extend((len(self.links) + np.searchsorted(cuts, ends, side="right")).tolist())
        self.links.frombytes(links.tobytes())
        # groups in turn, the ids of one side before those of the other
        shared = np.flatnonzero(met == 2)
        before_b = np.concatenate([[0], np.searchsorted(ends_b, shared, side="right")])
        until_a = np.searchsorted(ends_a, shared, side="right")
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + before_b[np.searchsorted(shared, ends_a)]] = a + self.ids * (met[ends_a] == 2)
        order[np.arange(len(b)) + until_a[np.searchsorted(shared, ends_b)]] = b + 2 * self.ids * (met[ends_b] == 2)
        names = list(map(self.names.__getitem__, order.tolist()))
        places = [0, *tokens.sum(axis=1).tolist()]
        self.groups += ["".join(names[x:y]) for x, y in zip(places, places[1:])]
        n_groups = np.diff(np.searchsorted(shared, ends, side="right"), prepend=0)
        self.sizes.frombytes(np.column_stack([np.diff(tokens, axis=0, prepend=0), n_groups]).astype(np.int64).tobytes())

    def counts_of(self, texts: list[list[int]]) -> tuple[np.ndarray, pa.Array]:
        """For each text the numbers of its tokens on both sides, groups and
        links, and its distinct links with their occurrences."""
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        window = np.fromiter(chain.from_iterable(texts), dtype=np.int64, count=len(owner))
        windows = np.frombuffer(self.sizes, dtype=np.int64).reshape(-1, 3)[window]
        until = np.concatenate([np.zeros((1, 3), dtype=np.int64), np.cumsum(windows, axis=0)])
        counts = np.diff(until[np.searchsorted(owner, np.arange(len(texts) + 1))], axis=0)
        links, bounds = np.frombuffer(self.links, dtype=np.int64), np.frombuffer(self.bounds, dtype=np.int64)
        sizes = bounds[window + 1] - bounds[window]
        after = np.cumsum(sizes)
        at = np.arange(after[-1] if len(after) else 0) + np.repeat(bounds[window] - after + sizes, sizes)
        owner = np.repeat(owner, sizes)
        pairs, pair = np.unique(links[at], return_inverse=True)
        distinct, n = np.unique(owner << 32 | pair, return_counts=True)
        pairs = pairs[distinct & 0xFFFFFFFF]
        columns = pairs >> 32, pairs & 0xFFFFFFFF, n
        rows = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], ["a", "b", "n"])
        offsets = np.searchsorted(distinct >> 32, np.arange(len(texts) + 1))
        n_links = np.bincount(owner, minlength=len(texts))
        return np.column_stack([counts, n_links]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


class Aligner:
    """Finds the windows of whole texts."""

    def __init__(self, definition: str, model: bytes):
        self.words = WordCache(definition)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = piece_tokens(self.pieces)
        self.b = Side(tokens)
        self.windows = Windows(Side(byte_level_tokens(self.words)), self.b)
        # a piece that goes on behind a space would tie words together
        self.apart = not any(b" " in t.lstrip(b" ") for t in tokens)
        self.clear()

    def clear(self) -> None:
        self.windows.clear()
        # the window of each word; -1 where the whole text has to be looked at
        self.known = {"": -1}

    def _learn(self, words: list[str]) -> None:
        for word, b in zip(words, self.pieces.encode(words, num_threads=1)):
            alone = not word[0].isspace() and self.b.spells(b, b" " + word.encode())
            self.known[word] = self.windows.number(self.words.behind_space(word), array("I", b).tobytes()) if alone else -1

    def _whole(self, text: str) -> list[int]:
        b = self.pieces.encode(text)
        # the byte-level tokens always spell their text
        if not text or not self.b.spells(b, b" " + text.encode()):
            return []
        return self.windows.cut(np.frombuffer(self.words.encode(" " + text), dtype=np.uint32), np.array(b, dtype=np.uint32))

    def windows_of(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's windows, all of them aligned; none for a
        text that a tokenizer changes."""
        if len(self.windows.numbers) > KEPT_WINDOWS:
            self.clear()
        split = [text.split(" ") if self.apart else [""] for text in texts]
        self._learn(list(set().union(*split).difference(self.known)))
        found = [list(map(self.known.__getitem__, words)) for words in split]
        found = [self._whole(text) if -1 in own else own for text, own in zip(texts, found)]
        self.windows.align()
        return found


def _steps(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` in steps of about ``STEP_CHARS``; null reads as empty."""
    first, held, size = 0, [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= STEP_CHARS:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


def _alignments(definition, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(definition.value, model.value), TaskContext.get().partitionId() << 33
        with without_collections():
            for batch in batches:
                for first, texts in _steps(batch.column(1)):
                    found = aligner.windows_of(texts)
                    groups = ("".join(map(aligner.windows.groups.__getitem__, own))[:-1] for own in found)
                    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                    counts, links = aligner.windows.counts_of(found)
                    rows = np.arange(row, row + len(texts))
                    row += len(texts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows), batch.column(0).slice(first, len(texts)), *map(pa.array, counts.T.copy()), pa.array(digests), links],
                        ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
                    )

    return run


def aligned_texts(docs: DataFrame, tokenizer_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's tokens, groups and links between a byte-level tokenizer
    (``a``, a JSON definition, given the text behind a space) and a piece model
    (``b``, of the BPE kind, which adds that space itself).  ``links`` has each distinct pair of
    ids once, with its occurrences; ``groups_sha256`` is the digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``; ``row`` numbers the rows."""
    spark = docs.sparkSession
    share_library(spark)
    with open(tokenizer_path, encoding="utf-8") as f, open(pieces_path, "rb") as g:
        definition, model = spark.sparkContext.broadcast(f.read()), spark.sparkContext.broadcast(g.read())
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_alignments(definition, model), TEXT_SCHEMA.format(docs.schema["id"].dataType.simpleString()))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, documents, best)``: in how many documents two ids are linked,
    and whether no other partner of ``a`` has more."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("documents"))
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def aligned_corpus(docs: DataFrame, tokenizer_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)`` for each text: ``n_best`` links are between an id and its
    most usual partner in the corpus (ties included), and ``count_sum`` adds up
    in how many documents each link's pair of ids is linked."""
    aligned = stored(aligned_texts(docs, tokenizer_path, pieces_path, id_col, text_col), "aligned-texts")
    counts = stored(pair_counts(aligned), "aligned-pairs")
    # The vocabularies bound the pairs, not the corpus; they are sent out in
    # slices of bounded size, and the links stay where they are.
    slices = max(1, -(-counts.count() // BROADCAST_PAIRS))
    part = F.pmod(F.hash("a", "b"), F.lit(slices))
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    sums = None
    for k in range(slices):
        met = links.where(part == k).join(F.broadcast(counts.where(part == k)), ["a", "b"])
        met = met.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
        sums = met if sums is None else sums.unionByName(met)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    out = aligned.drop("links").join(sums, "row", "left")
    found = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return out.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", *found, "groups_sha256")
