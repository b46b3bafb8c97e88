"""Whole texts to token ids, with words looked up before they are tokenised."""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

# Entries kept in each table before it starts afresh (about 90 MB), and their longest length.
KEPT, LONGEST_KEPT = 500_000, 64
_SPACE_WITHOUT_WORD = re.compile(r" (?:\s|$)").search
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)").split
# Latin letters that neither composing nor lower-casing turns into several characters.
LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x250)) if c not in (0xD7, 0xF7, 0x130)]
_LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
# Marks that no rule takes together with letters; the apostrophe is not one of them.
_MARK = r"\n!-&(-,./:-@\[-`{-~\-"
_PARTS = re.compile(f"[{_LETTER}]+|[{_MARK}]+").findall
_LETTERS_AND_MARKS = re.compile(f"([{_LETTER}]+)([{_MARK}]*)").fullmatch
_HAS_PARTS = re.compile(f"[{_LETTER}][{_LETTER}{_MARK}]*").fullmatch


class WordCache:
    """A tokenizer that encodes each word once.

    It fits tokenizers that always cut before a space with a word behind it,
    and between letters and marks such as a comma, as byte-level BPE and BPE
    with word ends do: there a text's ids are those of its parts.  Strings of
    special tokens count as ordinary text, so no text can forge an end mark."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}  # each read as if behind a space
        self.parts: dict[str, bytes] = {}
        # how the vocabulary writes a space before letters, and each letter
        self.space = self._piece(" a")[:-1]
        self.letters = {ord(c): self._piece("a" + c)[1:] for c in LETTERS}

    def _piece(self, text: str) -> str:
        own = self.tokenizer
        return own.pre_tokenizer.pre_tokenize_str(own.normalizer.normalize_str(text) if own.normalizer else text)[0][0]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str, space: str = "") -> bytes:
        """Ids of a run of letters or marks."""
        key = space + part
        ids = self.parts.get(key)
        if ids is None:
            if part[0].isalpha():
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize((space and self.space) + part.translate(self.letters))]).tobytes()
            else:
                ids = self._whole(key)
            self._keep(self.parts, key, ids)
        return ids

    def behind_space(self, word: str) -> bytes:
        """Ids of a word behind a space, which ``words`` need not hold."""
        plain = _LETTERS_AND_MARKS(word)
        if plain:  # most words
            letters, marks = plain.groups()
            ids = self.words.get(letters) if marks else None
            if ids is None:
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(self.space + letters.translate(self.letters))]).tobytes()
                if marks:
                    self._keep(self.words, letters, ids)
            return ids + (self.parts.get(marks) or self._part(marks)) if marks else ids
        if _HAS_PARTS(word):
            first, *rest = _PARTS(word)
            return self._part(first, " ") + b"".join(map(self._part, rest))
        return self._whole(" " + word)

    def _word(self, word: str) -> bytes:
        ids = self.behind_space(word)
        self._keep(self.words, word, ids)
        return ids

    @staticmethod
    def _keep(table: dict[str, bytes], key: str, ids: bytes) -> None:
        if len(key) <= LONGEST_KEPT:
            if len(table) >= KEPT:
                table.clear()
            table[key] = ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        first, *words = _SPACE_BEFORE_WORD(text) if _SPACE_WITHOUT_WORD(text) else text.split(" ")
        known = self.words.get
        return (self._whole(first) if first else b"") + b"".join([known(w) or self._word(w) for w in words])
