"""Near copies by exact Jaccard similarity of word-shingle sets.

Two texts are linked when the intersection of their shingle sets is at least
``threshold`` of the union; the result names the connected component of each
document.  No link between different texts is lost, and no pair is formed
that cannot matter:

* **Size-banded tiles.**  A band holds set sizes from ``lo`` to ``lo / t^2``.
  Sets that may link differ in at most ``d`` shingles, where ``d`` follows
  from the band, so of ``d + 1`` hash ranges at least one holds the same
  shingles in both.  A tile is the sets of a band, and those slightly larger,
  that agree in one such range.  Where a short text leaves a range empty, the
  smallest shingle hashes (a prefix filter) name further tiles.
* **Links to a tile's first set.**  Each member is compared with the tile's
  first set; large groups of near copies become one component that way,
  without forming all their pairs.
* **Bitmap signatures.**  In tiles that still hold several components,
  members of different components are compared by parity bitmaps of their
  sets: the differing bits bound the overlap from above.  Only members that
  may link to another component go on.  Tiles of more than ``TILE_ROWS`` sets
  are cut into blocks that meet pairwise in separate tasks.
* **Exact intersection.**  Their pairs are decided on the sorted arrays of both
  texts' shingle hashes (64 bits), inside the tile's task.  It joins components
  as it goes and skips pairs already joined, so a tile hands on fewer links
  than it has members.

Rows: a null or wordless text has an empty set and links with nothing;
repeated rows form one component; rows without an id take part and pass their
component on, though a component made up of such rows alone has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasql.llm.hashing import distinct_shingles, mix, segment_sums
from atlasql.llm.storage import stored
from atlasql.llm.workers import gives_memory_back, share_library
from atlasql.operators.components import connected_components

TILE_ROWS = 1024
# Beyond so many hash ranges, the chance that two linked sets agree only in
# ranges that are empty in both is under 1e-12.
RANGES_WITH_PREFIX = 40


class Bands:
    """The size bands of a threshold and the ranges that each one needs."""

    def __init__(self, threshold: float, largest: int = 1 << 40):
        self.t = Fraction(str(threshold))
        low = [1]
        while low[-1] < largest:
            low.append(max(low[-1] + 1, -((-low[-1] * self.t.denominator**2) // self.t.numerator**2)))
        self.low = np.array(low, dtype=np.int64)
        high = [x - 1 for x in low[1:]]
        reach = [h * self.t.denominator // self.t.numerator for h in high]
        self.reach = np.array(reach, dtype=np.int64)
        spread = self.t.denominator - self.t.numerator, self.t.denominator + self.t.numerator
        self.ranges = np.array([(h + r) * spread[0] // spread[1] + 1 for h, r in zip(high, reach)], dtype=np.int64)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low, sizes, side="right") - 1


def _range_tiles(sets: np.ndarray, bounds: np.ndarray, band: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """``(tile key, row)`` of the sets between ``bounds``, in the tiles of ``band``."""
    sizes = np.diff(bounds)
    ranges = bands.ranges[band]
    row = np.repeat(np.arange(len(sizes)), sizes)
    part = ((sets >> np.uint64(33)) * ranges[row].astype(np.uint64)) >> np.uint64(31)
    new = np.ones(len(sets), dtype=bool)
    new[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    sums = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), first) if len(first) else np.zeros(0, np.uint64)
    owner = row[first]
    tag = (band[owner].astype(np.uint64) << np.uint64(40)) + part[first]
    keys = mix(sums + mix(tag + np.uint64(1)))
    # short sets that leave a range empty
    filled = np.bincount(owner, minlength=len(sizes))
    gap = (filled < ranges) & (ranges <= RANGES_WITH_PREFIX) & (sizes > 0)
    if not gap.any():
        return keys, owner
    t = bands.t
    prefix = np.where(gap, sizes - -((-sizes * t.numerator) // t.denominator) + 1, 0)
    place = np.arange(len(sets)) - bounds[:-1][row]
    chosen = place < prefix[row]
    more = mix(sets[chosen] ^ mix((band[row[chosen]].astype(np.uint64) << np.uint64(40)) + np.uint64(0xABCDEF)))
    return np.concatenate([keys, more]), np.concatenate([owner, row[chosen]])


def _digests(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each set."""
    sizes = np.diff(bounds).astype(np.uint64)
    return (
        mix(segment_sums(mix(sets + np.uint64(0x1234567)), bounds) + sizes).view(np.int64),
        mix(segment_sums(mix(sets ^ np.uint64(0x7F4A7C159E3779B9)), bounds) + sizes).view(np.int64),
    )


def bitmap_bits(size: int) -> int:
    """Bits of a set's bitmap: a power of two, at least eight for each shingle."""
    return 1 << max(6, (8 * size - 1).bit_length())


def _bitmap(shingles: np.ndarray) -> bytes:
    """Bit ``h mod bits`` is the parity of the set's hashes that fall on it."""
    bits = bitmap_bits(len(shingles))
    parity = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").tobytes()


def _folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    """A bitmap cut down to ``words`` 64-bit words by parity."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, words), axis=0)


def _describe(n: int):
    @gives_memory_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets, bounds in distinct_shingles(batch.column(1), n):
                a, b = _digests(sets, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(a)), pa.array(np.diff(bounds)), pa.array(a), pa.array(b)],
                    ["id", "n_shingles", "digest", "check"],
                )

    return run


def _texts_by_digest(n: int):
    """Texts to ``(digest, text)``, for those with words."""

    @gives_memory_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets, bounds in distinct_shingles(batch.column(0), n):
                digest, _ = _digests(sets, bounds)
                part = pa.RecordBatch.from_arrays([pa.array(digest), batch.column(0).slice(row, len(digest))], ["digest", "text"])
                yield part.filter(pa.array(np.diff(bounds) > 0))

    return run


def _tiles(n: int, threshold: float):
    @gives_memory_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(threshold)
        seen: set[int] = set()
        for batch in batches:
            for _, sets, bounds in distinct_shingles(batch.column(0), n):
                digest, _ = _digests(sets, bounds)
                sizes = np.diff(bounds)
                # a set that this task has met before adds nothing
                fresh = np.array([s > 0 and d not in seen and not seen.add(d) for d, s in zip(digest.tolist(), sizes.tolist())], dtype=bool)
                sets = sets[np.repeat(fresh, sizes)]
                sizes, digest = sizes[fresh], digest[fresh]
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                own = bands.of(sizes)
                for step in range(3):
                    band = own - step
                    fits = (band >= 0) & (sizes <= bands.reach[np.maximum(band, 0)])
                    if not fits.any():
                        continue
                    limits = np.concatenate([[0], np.cumsum(sizes[fits])])
                    keys, owner = _range_tiles(sets[np.repeat(fits, sizes)], limits, band[fits], bands)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(digest[fits][owner])], ["tile", "digest"])

    return run


@gives_memory_back
def _links_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by tile and digest become ``(tile, first, digest)`` for each
    set but a tile's first; tiles of one set vanish.  Holds one batch."""
    tile = first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tiles, digests = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if tile is not None:
            tiles, digests = np.concatenate([[tile, tile], tiles]), np.concatenate([[first, last], digests])
        new = np.ones(len(tiles), dtype=bool)
        new[1:] = tiles[1:] != tiles[:-1]
        head = digests[np.maximum.accumulate(np.where(new, np.arange(len(tiles)), 0))]
        repeat = np.zeros(len(tiles), dtype=bool)
        repeat[1:] = ~new[1:] & (digests[1:] == digests[:-1])
        if tile is not None:
            repeat[:2] = True
        keep = ~repeat & (digests != head)
        tile, first, last = tiles[-1], head[-1], digests[-1]
        yield pa.RecordBatch.from_arrays([pa.array(tiles[keep]), pa.array(head[keep]), pa.array(digests[keep])], ["tile", "first", "digest"])


def _linked(x: np.ndarray, y: np.ndarray, t: Fraction) -> bool:
    """Whether two sorted sets share at least ``t`` of their union."""
    if len(x) > len(y):
        x, y = y, x
    place = np.searchsorted(y, x)
    common = int(np.count_nonzero(y[np.minimum(place, len(y) - 1)] == x))
    return t.denominator * common >= t.numerator * (len(x) + len(y) - common)


def _verified(n: int, threshold: float):
    t = Fraction(str(threshold))

    @gives_memory_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            a, b = batch.column(names.index("a")).to_numpy(), batch.column(names.index("b")).to_numpy()
            linked = np.zeros(batch.num_rows, dtype=bool)
            # both sides of a stretch of rows at a time
            for at in range(0, batch.num_rows, 256):
                left = _sets_of(batch.column(names.index("text_a")).slice(at, 256), n)
                right = _sets_of(batch.column(names.index("text_b")).slice(at, 256), n)
                for i, ((da, x), (db, y)) in enumerate(zip(left, right), at):
                    if da != a[i] or db != b[i]:
                        continue  # another text under a repeated id
                    linked[i] = _linked(x, y, t)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], ["src", "dst"])

    return run


def _sets_of(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    for _, sets, bounds in distinct_shingles(column, n):
        digest, _ = _digests(sets, bounds)
        for i, d in enumerate(digest.tolist()):
            yield d, sets[bounds[i] : bounds[i + 1]]


def _bitmaps(n: int):
    @gives_memory_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets, bounds in distinct_shingles(batch.column(0), n):
                digest, _ = _digests(sets, bounds)
                maps = [_bitmap(sets[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(digest), pa.array(np.diff(bounds)), pa.array(maps, pa.binary())], ["digest", "size", "bitmap"])

    return run


def _tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[list]]]:
    """``(tile, i, j)`` and the other columns' rows, for each such key of a
    sorted input."""
    held, key = [], None
    for batch in batches:
        for tile, i, j, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if (tile, i, j) != key:
                if held:
                    yield key, held
                held, key = [], (tile, i, j)
            held.append(row)
    if held:
        yield key, held


def _close_pairs(label: np.ndarray, block: np.ndarray, size: np.ndarray, bitmaps: list[bytes], t: Fraction) -> Iterator[tuple[int, np.ndarray]]:
    """Each member with those after it that have another label and a bitmap
    that allows a link; where two blocks meet, only pairs across them."""
    low, high = t.denominator - t.numerator, t.denominator + t.numerator
    words = min(map(len, bitmaps)) // 8
    maps = np.stack([_folded(np.frombuffer(b, dtype=np.uint64), words) for b in bitmaps])
    across = len(np.unique(block)) > 1
    for i in range(len(label) - 1):
        j = np.flatnonzero((label[i + 1 :] != label[i]) & ((block[i + 1 :] != block[i]) | (not across))) + i + 1
        if len(j):
            differ = np.bitwise_count(maps[j] ^ maps[i]).sum(axis=1, dtype=np.int64)
            yield i, j[high * differ <= low * (size[j] + size[i])]


def _close_members(threshold: float):
    """Members of a tile that may link to another of its components."""
    t = Fraction(str(threshold))

    @gives_memory_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in _tile_rows(batches):
            digest, label, block, size = (np.array(c) for c in list(zip(*rows))[:4])
            close = np.zeros(len(rows), dtype=bool)
            for i, j in _close_pairs(label, block, size, [r[4] for r in rows], t):
                close[j] = True
                close[i] |= len(j) > 0
            if close.any():
                columns = [*(np.full(close.sum(), k) for k in key), digest[close], label[close], block[close]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tile", "i", "j", "digest", "label", "block"])

    return run


def _links_in_tiles(n: int, threshold: float):
    """Links that join the components of a tile, decided on its texts."""
    t = Fraction(str(threshold))

    def links(rows: list[list]) -> Iterator[tuple[int, int]]:
        digest, label, block, texts = zip(*rows)
        sets = [s for _, s in _sets_of(pa.array(texts, pa.string()), n)]
        above = {x: x for x in label}

        def top(x: int) -> int:
            while above[x] != x:
                above[x] = x = above[above[x]]
            return x

        sizes = np.array([len(s) for s in sets])
        for i, near in _close_pairs(np.array(label), np.array(block), sizes, [_bitmap(s) for s in sets], t):
            for j in near.tolist():
                a, b = top(label[i]), top(label[j])
                if a != b and _linked(sets[i], sets[j], t):
                    above[a] = b
                    yield digest[i], digest[j]

    @gives_memory_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _tile_rows(batches):
            found = list(links(rows))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["src", "dst"])

    return run


def _set_keys(sets: DataFrame) -> DataFrame:
    """``(digest, nameless, key)``: where each set's text is found, under the
    id that owns it or, where no row with an id has it, under its digest."""
    return sets.select("digest", F.col("owner").isNull().alias("nameless"), F.coalesce("owner", "digest").alias("key"))


def _decide(texts: DataFrame, sets: DataFrame, pairs: DataFrame, n: int, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` of digests that are linked, as ``(src, dst)``."""
    keys = _set_keys(sets)
    named = pairs.join(keys.toDF("a", "nameless_a", "key_a"), "a").join(keys.toDF("b", "nameless_b", "key_b"), "b")
    right, left = (texts.select(*(F.col(c).alias(f"{c}_{x}") for c in ("nameless", "key", "text"))) for x in "ba")
    both = named.join(right, ["nameless_b", "key_b"]).join(left, ["nameless_a", "key_a"]).select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_verified(n, threshold), "src long, dst long").distinct()


def _late_links(docs: DataFrame, texts: DataFrame, sets: DataFrame, members: DataFrame, label: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links ``(src, dst)`` that join components of tiles with several."""
    labelled = members.join(label, "digest")
    split = labelled.groupBy("tile").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    blocks = labelled.join(split.select("tile", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("blocks")), "tile")
    blocks = stored(blocks.withColumn("block", F.expr("int(pmod(xxhash64(digest), blocks))")), "ngram-mixed-tiles")
    maps = docs.select("text").mapInArrow(_bitmaps(n), "digest long, size long, bitmap binary")
    maps = maps.join(blocks.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"])
    meet = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meet = meet.select("tile", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "digest", "label", "block").join(maps, "digest")
    meet = meet.select("tile", "i", "j", "digest", "label", "block", "size", "bitmap").repartition("tile", "i", "j").sortWithinPartitions("tile", "i", "j")
    close = stored(meet.mapInArrow(_close_members(threshold), "tile long, i long, j long, digest long, label long, block long"), "ngram-close-members")
    # an id may own several rows; the text with the set's digest is the one
    wanted = close.select("digest").distinct().join(_set_keys(sets), "digest")
    found = texts.join(wanted.select("nameless", "key").distinct(), ["nameless", "key"], "left_semi").select("text")
    found = stored(found.mapInArrow(_texts_by_digest(n), "digest long, text string").dropDuplicates(["digest"]), "ngram-close-texts")
    tiles = close.join(found, "digest").select("tile", "i", "j", "digest", "label", "block", "text")
    tiles = tiles.repartition("tile", "i", "j").sortWithinPartitions("tile", "i", "j")
    return stored(tiles.mapInArrow(_links_in_tiles(n, threshold), "src long, dst long"), "ngram-late-links")


def _joined(label: DataFrame, links: DataFrame) -> DataFrame:
    """``label`` (digest, label) after joining the components that ``links`` connect."""
    ends = links.join(label.select(F.col("digest").alias("src"), F.col("label").alias("u")), "src").join(
        label.select(F.col("digest").alias("dst"), F.col("label").alias("v")), "dst"
    )
    joined = connected_components(label.select(F.col("label").alias("node")), ends.select(F.col("u").alias("src"), F.col("v").alias("dst")))
    joined = joined.select(F.col("node").alias("before"), F.col("label").alias("after"))
    return stored(label.join(joined, label["label"] == joined["before"]).select("digest", F.col("after").alias("label")), "ngram-components")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)``, one row for each row of
    ``docs``: the size of its shingle set, and the least id that it reaches by
    links (its own where it has none).  Ids are whole numbers."""
    share_library(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(docs.mapInArrow(_describe(words), "id long, n_shingles long, digest long, check long"), "ngram-sets")
    sets = rows.where("n_shingles > 0").groupBy("digest", "check", "n_shingles").agg(F.min("id").alias("owner"))
    # texts that only rows without an id have are looked up by their digest
    nameless = docs.where("id is null").select("text").mapInArrow(_texts_by_digest(words), "digest long, text string")
    nameless = stored(nameless.join(sets.where("owner is null").select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"]), "ngram-nameless-texts")
    texts = docs.where("id is not null").select(F.lit(False).alias("nameless"), F.col("id").alias("key"), "text")
    texts = texts.union(nameless.select(F.lit(True), "digest", "text"))
    tiles = docs.select("text").mapInArrow(_tiles(words, threshold), "tile long, digest long")
    shared = stored(
        tiles.repartition("tile").sortWithinPartitions("tile", "digest").mapInArrow(_links_to_first, "tile long, first long, digest long"),
        "ngram-tiles",
    )
    stars = shared.select(F.col("first").alias("a"), F.col("digest").alias("b")).distinct()
    links = stored(_decide(texts, sets, stars, words, threshold), "ngram-links")
    nodes = sets.select(F.col("digest").alias("node"))
    label = connected_components(nodes, links).withColumnRenamed("node", "digest")
    label = stored(label, "ngram-components")

    # tiles that still hold several components
    members = shared.select("tile", "digest").union(shared.select("tile", F.col("first").alias("digest")).distinct())
    label = _joined(label, _late_links(docs, texts, sets, members, label, words, threshold))
    owners = label.withColumnRenamed("label", "component").join(sets.groupBy("digest").agg(F.min("owner").alias("owner")), "digest")
    named = owners.join(owners.groupBy("component").agg(F.min("owner").alias("component_id")), "component").select("digest", "component_id")
    out = rows.where("n_shingles > 0").join(named, "digest").select("id", "n_shingles", "component_id")
    empty = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return out.unionByName(empty).withColumnRenamed("id", id_col)


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row of each group of near copies, that of least id, with the columns
    of ``docs``.  Of rows that repeat an id one stays.  Rows without an id are
    compared by equal texts only, among themselves."""
    groups = stored(near_copies(docs, id_col, text_col, words, threshold), "ngram-groups")
    key = docs[id_col]
    # the name of the ids to look up clashes with no column
    own = "_".join(["id", *docs.columns])
    ids = groups.where(F.col(id_col).isNotNull()).withColumnRenamed(id_col, own)
    later = stored(ids.where(F.col(own) != F.col("component_id")).select(own).distinct(), "ngram-later-copies")
    repeated = stored(ids.groupBy(own).count().where("count > 1").select(own), "ngram-repeated-ids")
    first = docs.join(later, key == F.col(own), "left_anti")
    single = first.where(key.isNotNull()).join(repeated, key == F.col(own), "left_anti")
    same = first.join(repeated, key == F.col(own), "left_semi").dropDuplicates([id_col])
    return single.unionByName(same).unionByName(docs.where(key.isNull()).dropDuplicates([text_col]))
