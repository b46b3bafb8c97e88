"""Byte-level BPE as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of a text piece exactly when every two
neighbours are what their joined bytes encode to.  That makes encoding a
finite-state job: after each byte, the open readings are the last token, and a
place in the vocabulary's trie for the token under way.  ``Transducer``
determinises these readings on demand.  The bytes read so far have one encoding,
so a state tells one token that ends there; followed from the end of a piece
backwards, these tokens are its ids.  The merge order is consulted only for
token pairs that occur.

Decoding looks tokens up; ``StreamDecoder`` turns their bytes into text as
they come, holding back the bytes of an unfinished character.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasql.llm.workers import gives_memory_back, share_library, without_collections

# Ids decoded at once.
STEP_IDS = 4096
# The pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Before a space with a word behind it there is always a cut.  Other spaces take a closer look.
_SPACE_WITHOUT_WORD = re.compile(r" (?:\s|$)").search
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)").split
# Entries kept before a worker starts its tables afresh (under 200 MB in all).
# Words met once, such as keys and numbers, wait in a smaller table of their own.
KEPT_STATES, KEPT_PAIRS, KEPT_WORDS, KEPT_NEW = 150_000, 500_000, 200_000, 100_000
# The trie node in a reading's number; its last token stands above.
_NODE = 0xFFFFFFFF
# Beside the next states by byte, a state holds its readings and the token that ends there.
_READINGS, _ENDED = -1, -2


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from rank lines ``<base64> <id>``."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line.strip())}


def joined(piece: bytes, ranks: dict[bytes, int], parts_left: int = 1) -> list[bytes]:
    """Parts after joining, again and again, the leftmost neighbours of lowest
    rank, until ``parts_left`` remain or none can be joined."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > parts_left:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Encodes one piece of text at a time; memory stays under the limits
    above, as full tables are dropped and filled anew."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.lengths = {i: len(t) for t, i in ranks.items()}
        # the trie: children of each node by byte, and the token that ends there
        self.children: list[dict[int, int]] = [{}]
        self.ends: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children[node].setdefault(byte, len(self.ends))
                if node == len(self.ends):
                    self.children.append({})
                    self.ends.append(-1)
            self.ends[node] = rank
        self.start = (max(self.tokens, default=-1) + 1) << 32  # stands for the last token where there is none yet
        self.pairs: dict[int, bool] = {}  # by both ids in one number
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.states: dict[tuple[int, ...], dict] = {}
        self.restart()

    def restart(self) -> None:
        # a state gives the next one by byte; states refer to each other, so
        # that only emptying them frees their memory
        for state in self.states.values():
            state.clear()
        # a reading: last token and trie node under way, in one number
        self.first = {_READINGS: (self.start,), _ENDED: -1}
        self.states = {self.first[_READINGS]: self.first}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that a token is joined from; None for a single byte."""
        known = self.halves.get(token, False)
        if known is False:
            data = self.tokens[token]
            known = self.halves[token] = tuple(self.ranks[x] for x in joined(data, self.ranks, 2)) if len(data) > 1 else None
        return known

    def _neighbours(self, a: int, b: int) -> bool:
        """Whether tokens ``a`` and ``b`` stay apart when their bytes are
        encoded together.  Walks back through the joins on both sides of the
        seam, latest first: at no time may the two tokens that meet there join
        before either is taken up by its own side (the left one on a tie)."""
        taken_a = taken_b = len(self.ranks)
        while True:
            join = self.ranks.get(self.tokens[a] + self.tokens[b])
            if join is not None and join < taken_a and join <= taken_b:
                return False
            of_a, of_b = self._halves(a), self._halves(b)
            if of_a and (not of_b or a > b):
                taken_a, a = a, of_a[1]
            elif of_b:
                taken_b, b = b, of_b[0]
            else:
                return True

    def _move(self, state: dict, byte: int) -> dict:
        children, ends, pairs, after, ended = self.children, self.ends, self.pairs, [], -1
        for reading in state[_READINGS]:
            node = reading & _NODE
            last, node = reading - node, children[node].get(byte)
            if node is None:
                continue
            token = ends[node]
            if token >= 0 and ended < 0:
                apart = last == self.start or pairs.get(last | token)
                if apart is None:
                    if len(pairs) >= KEPT_PAIRS:
                        pairs.clear()
                    apart = pairs[last | token] = self._neighbours(last >> 32, token)
                if apart:
                    ended = token
            if children[node]:
                after.append(last | node)
        after.append(ended << 32)
        key = tuple(after)
        if key not in self.states:
            self.states[key] = {_READINGS: key, _ENDED: ended}
        state[byte] = self.states[key]
        return state[byte]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > KEPT_STATES:
            self.restart()
        state, move = self.first, self._move
        path = [state := state.get(byte) or move(state, byte) for byte in piece]
        out, at, lengths = [], -1, self.lengths
        last = -len(path)
        while at >= last:
            token = path[at][_ENDED]
            out.append(token)
            at -= lengths[token]
        out.reverse()
        return out


# A character at the end that the next step may go on with.
_OPEN_END = re.compile(rb"[\xc2-\xf4][\x80-\xbf]{0,2}\Z").search


class StreamDecoder:
    """Bytes to text in steps, by a UTF-8 state machine: the state is the
    range that the next byte must lie in and the number of bytes still due.
    Between characters, well-formed bytes are taken all at once."""

    def __init__(self) -> None:
        self.held = bytearray()
        self.due, self.low, self.high = 0, 0x80, 0xBF

    def feed(self, data: bytes) -> str:
        """Text finished by ``data``; each broken sequence reads as U+FFFD."""
        first = 0
        while self.due and first < len(data) and 0x80 <= data[first] <= 0xBF:
            first += 1
        begun = self._step(data[:first])
        if self.due:
            return begun + self._step(data[first:])
        cut = _OPEN_END(data, max(first, len(data) - 3))
        last = cut.start() if cut else len(data)
        try:
            return begun + data[first:last].decode() + self._step(data[last:])
        except UnicodeDecodeError:
            return begun + self._step(data[first:])

    def _step(self, data: bytes) -> str:
        """The same byte by byte."""
        out = bytearray()
        for byte in data:
            if self.due and self.low <= byte <= self.high:
                self.held.append(byte)
                self.due, self.low, self.high = self.due - 1, 0x80, 0xBF
                if not self.due:
                    out += self.held
                    self.held.clear()
                continue
            if self.due:
                out += b"\xef\xbf\xbd"
                self.held.clear()
                self.due, self.low, self.high = 0, 0x80, 0xBF
            if byte < 0x80:
                out.append(byte)
            elif 0xC2 <= byte <= 0xF4:
                self.held.append(byte)
                self.due = 1 if byte < 0xE0 else 2 if byte < 0xF0 else 3
                self.low = {0xE0: 0xA0, 0xF0: 0x90}.get(byte, 0x80)
                self.high = {0xED: 0x9F, 0xF4: 0x8F}.get(byte, 0xBF)
            else:
                out += b"\xef\xbf\xbd"
        return out.decode()

    def close(self) -> str:
        """What an unfinished character leaves."""
        rest = "�" if self.due else ""
        self.__init__()
        return rest


class Codec:
    """Whole texts to ids and back, with a table of recent words, each with the
    space before it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.transducer = ranks, Transducer(ranks)
        self.split = regex.compile(PIECES).findall
        self.known: dict[str, bytes] = {}
        self.new: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        ids, whole, encode = [], self.ranks.get, self.transducer.encode
        for piece in self.split(text):
            data = piece.encode()
            token = whole(data)
            if token is None:
                ids += encode(data)
            else:
                ids.append(token)
        return array("I", ids).tobytes()

    def _word(self, word: str) -> bytes:
        ids = self.new.pop(word, None)
        table, most = (self.new, KEPT_NEW) if ids is None else (self.known, KEPT_WORDS)
        if ids is None:
            ids = self._ids(" " + word)
        if len(word) <= 64:
            if len(table) >= most:
                table.clear()
            table[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as unsigned 32-bit integers, little-endian."""
        first, *words = _SPACE_BEFORE_WORD(text) if _SPACE_WITHOUT_WORD(text) else text.split(" ")
        known = self.known.get
        return self._ids(first) + b"".join([known(w) or self._word(w) for w in words])

    def decode(self, ids: bytes) -> bytes:
        return decoded(ids, self.transducer.tokens)


def decoded(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes of packed ids."""
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


# Which tokens can be neighbours takes long to find out and little room: a
# worker keeps it between tasks, under the rank lines' digest, as two arrays.
_pairs: dict[str, tuple[array, bytes]] = {}


def _with_ids(ranks_file, at: int):
    @gives_memory_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark keeps the worker for other tasks, which need its memory, so
        # the codec itself lives as long as this task
        own, key = Codec(read_ranks(ranks_file.value)), hashlib.sha256(ranks_file.value).hexdigest()
        pairs = own.transducer.pairs
        pairs.update(zip(*_pairs.get(key, ((), ()))))
        with without_collections():
            for batch in batches:
                texts = batch.column(at)
                # slices keep the ids of one step small beside long texts
                for row in range(0, batch.num_rows, 512):
                    ids = [own.encode(t.as_py() or "") for t in texts.slice(row, 512)]
                    part = batch.slice(row, 512)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "token_ids"])
        _pairs.clear()
        _pairs[key] = array("Q", pairs), bytes(pairs.values())
        own.transducer.restart()  # frees the states

    return run


def encoded(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the ids of the whole text as packed
    little-endian unsigned 32-bit integers (a null text counts as empty).  A
    column of that name is replaced.  ``ranks_path`` is a file of rank lines
    that the submitting process can open; workers get its content."""
    share_library(docs.sparkSession)
    docs = docs.drop("token_ids")
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = docs.limit(0).withColumn("token_ids", F.lit(b"")).schema
    return docs.mapInArrow(_with_ids(ranks, docs.columns.index(text_col)), schema)


def _decoded_digest(ids: bytes, decode: Callable[[bytes], bytes]) -> str:
    """SHA-256 of the text that ``ids`` decode to, ``STEP_IDS`` at a time."""
    decoder, digest = StreamDecoder(), hashlib.sha256()
    for at in range(0, len(ids), 4 * STEP_IDS):
        digest.update(decoder.feed(decode(ids[at : at + 4 * STEP_IDS])).encode())
    digest.update(decoder.close().encode())
    return digest.hexdigest()


def _digests(ranks_file):
    @gives_memory_back
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = partial(decoded, tokens={i: t for t, i in read_ranks(ranks_file.value).items()})
        for batch in batches:
            ids = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(x) // 4 for x in map(memoryview, map(pa.BinaryScalar.as_py, ids))], pa.int64()),
                    pa.array([hashlib.sha256(x.as_py()).hexdigest() for x in ids]),
                    pa.array([_decoded_digest(x.as_py(), decode) for x in ids]),
                ],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_tokens, ids_sha256, decoded_sha256)`` for each text: what
    its ids are and what they decode to, to compare corpora and tokenizers."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids = encoded(docs, ranks_path).select("id", "token_ids")
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema["id"].dataType.simpleString()
    out = ids.mapInArrow(_digests(ranks), f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_col)
