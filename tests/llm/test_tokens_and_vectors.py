"""Token files, token alignment and hard negatives against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atlasql.llm import alignment, hard_negatives, token_files
from atlasql.llm.word_cache import WordCache

ODD_TEXTS = [
    None,
    "",
    " ",
    "one",
    "Two  spaces, a tab\tand\n a line end ",
    " leading, don't, it's 1234567 ÜBER straße",
    "x" * 3000,
    "naïve café 日本語 🙂🙂     é",
    "the end <|endoftext|> and <s> or </s>",
    "a mark ▁ that one of them reads as a space",
    "A" + " word" * 4000,
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["house", "running", "unbelievable", "über", "1999", "naïve", "(see", "it's", "…", "Zürich,", "e-mail"]
    return ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "n") for i, t in enumerate(texts)]
    # a repeated row, a repeated id and rows without an id
    rows += [rows[20], (rows[21][0], "another text", "n"), (None, "no id", "n"), (None, None, None)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_whole_texts(texts, name):
    with open(tokenizer_file(name), encoding="utf-8") as f:
        definition = f.read()
    whole, words = Tokenizer.from_str(definition), WordCache(definition)
    whole.encode_special_tokens = True
    for text in texts:
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text or ""), dtype="<u4").tolist() == want


def test_token_files_hold_the_corpus_in_order(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    stored = token_files.read_token_files(spark, path)
    rows = sorted(stored.collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    whole.encode_special_tokens = True
    encoded = lambda text: [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    given = docs.collect()
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in rows) == Counter((r.doc_id, tuple(encoded(r.text))) for r in given)
    ids = [r.doc_id if r.doc_id is not None else -1 for r in rows]
    assert ids == sorted(ids)
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (start, len(r.token_ids))
        start += r.n_tokens
    sums = Counter((r.start, r.ids_crc32) for r in token_files.checksums(stored).collect())
    assert sums == Counter((r.start, zlib.crc32(np.array(r.token_ids, dtype="<u4").tobytes())) for r in rows)


def test_a_look_up_by_id_reaches_the_files(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    found = token_files.read_token_files(spark, path).where(F.col("doc_id") == 33)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,33)" in plan and found.count() == 1


def test_no_documents_give_no_tokens(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs.limit(0), tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    assert token_files.checksums(token_files.read_token_files(spark, path)).count() == 0


def plain_alignment(texts):
    """Groups and linked pairs of each text, from byte positions alone."""
    words = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    words.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    codes = alignment.byte_level_codes()
    out = []
    for text in texts:
        a = words.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, bytes(codes[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if text else []
        b = pieces.encode(text) if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            out.append(None)
            continue
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, t in side:
                found.append((i, at, at + len(t)))
                at += len(t)
            spans.append(found)
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, links, start = [], [], 0
        for end in ends:
            left, right = ([s for s in side if start <= s[1] and s[2] <= end] for side in spans)
            groups.append("|".join(",".join(str(i) for i, _, _ in side) for side in (left, right)))
            links += [(x[0], y[0]) for x in left for y in right if x[1] < y[2] and y[1] < x[2]]
            start = end
        out.append((len(a), len(b), groups, links))
    return out


def test_letters_are_tokenised_once():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        words = WordCache(f.read())
    text = "the zorbling, zorbling zorbling."  # made-up text
    assert np.frombuffer(words.encode(text), np.uint32).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(words.words) == {"zorbling", "zorbling,", "zorbling."} and set(words.parts) == {",", "."}


def test_words_are_aligned_once():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f, open(tokenizer_file("piece_bpe_32k.model"), "rb") as g:
        aligner = alignment.Aligner(f.read(), g.read())
    # made-up texts; the last has a space without a word, so all of it is looked at
    texts = ["zorbling, the zorbling,", "the\nend the", "", "the  zorbling,"]
    found = aligner.windows_of(texts)
    assert [len(t) for t in found[:3]] == [3, 2, 0]
    assert found[0][0] == found[0][2] and found[0][1] == found[1][1] and found[3][-1] == found[0][0]
    assert set(aligner.known) == {"", "zorbling,", "the", "the\nend"}


def check_alignment(rows, given):
    """``rows`` of ``aligned_corpus`` against all documents ``(id, text)``."""
    plain = plain_alignment([t for _, t in given])
    counts = Counter(pair for p in plain if p for pair in set(p[3]))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = []
    for (i, _), p in zip(given, plain):
        if not p:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = p
        best = sum(counts[x] == most[x[0]] for x in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        want.append((i, n_a, n_b, len(groups), len(links), best, sum(counts[x] for x in links), digest))
    assert Counter(map(tuple, rows)) == Counter(want)


@pytest.mark.parametrize("pairs", [1_000_000, 300])
def test_alignment_equals_byte_positions(docs, monkeypatch, pairs):
    """Also where the pairs are sent out in slices."""
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", pairs)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    given = [(r.doc_id, r.text) for r in docs.collect()]
    check_alignment(alignment.aligned_corpus(docs, *files).collect(), given)
    assert alignment.aligned_corpus(docs.limit(0), *files).count() == 0


def plain_negatives(rows, every=100):
    """``rows`` of ``(id, label, vector)`` by comparing all pairs."""
    good = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in good}
    dot = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = []
    for a in (i for i in whole if i % every == 0):
        scores = sorted((-dot(a, i), i) for i in whole if i != a)
        top = [(-s, i) for s, i in scores if whole[i][0] == whole[a][0]][:5]
        for ps, p in top:
            near = [(-s, i) for s, i in scores if whole[i][0] != whole[a][0] and 80 * ps <= -100 * s <= 100 * ps][:5]
            out += [(a, p, k, i, ps, s) for k, (s, i) in enumerate(near, 1)]
    return out


VECTORS = "vec_id long, embedding array<float>, label int, id string"


@pytest.mark.parametrize("length,group,slot", [(16, 4096, 8192), (300, 2, 50)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, length, group, slot):
    for name, value in (("GROUP_ANCHORS", group), ("SLOT_ROWS", slot)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(length)
    centres = rng.normal(size=(3, length))
    rows = []
    for i in range(400):
        v = centres[i % 3] + rng.normal(size=length) * 0.7
        v = np.float32(np.round(v / np.linalg.norm(v), 1 if i % 2 else 3))  # coarse vectors tie
        rows.append((i, v.tolist(), int(rng.integers(3))))
    rows[7], rows[8], rows[9] = (7, None, 1), (8, rows[8][1], None), (9, [float("nan")] * length, 1)
    rows[10], rows[11], rows[12] = (10, [None] * length, 1), (11, [float("inf")] * length, 2), (12, rows[12][1][:5], 0)
    df = spark.createDataFrame([(*r, "x") for r in [*rows, rows[0], rows[50], (None, rows[0][1], 1)]], VECTORS)
    got = Counter(map(tuple, hard_negatives.hard_negatives(df, anchor_every=20).collect()))
    assert got == Counter(plain_negatives([(i, label, v) for i, v, label in rows], 20)) and len(got) > 50


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS)).count() == 0


def test_residue_products_are_exact():
    rng = np.random.default_rng(2)
    for length, largest in ((1, 1), (64, 300), (1000, 5000), (700, 1 << 20)):
        a, b = (rng.integers(-largest, largest + 1, (n, length)) for n in (5, 8))
        products = hard_negatives.ResidueProducts(length, int(max((a**2).sum(axis=1).max(), (b**2).sum(axis=1).max())))
        assert (products.scores(products.residues(a), products.residues(b)) == a @ b.T).all()
