"""Encode whole texts with a tokenizer file, sharing the work of repeated words.

Byte-pair merging never crosses a word boundary, so a text's ids are the ids of
its pieces in order. Each Python worker keeps the ids of pieces it has met in a
bounded table and encodes only new ones; texts whose white space would make
pieces depend on each other are encoded in one go.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A piece table beyond this many ids is started anew.
MAX_CACHED_IDS = 12_000_000
_MARK = "\x1f"
_ENCODERS: dict[tuple[str, int], "PieceEncoder"] = {}


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


class PieceEncoder:
    """Encode texts with one tokenizer file.

    ``drops_spaces`` says that the tokenizer ignores white space and case, so
    words are looked up without the space before them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        probe = self.tokenizer.encode(" A  b\n", add_special_tokens=False).ids
        self.drops_spaces = probe == self.tokenizer.encode("a b", add_special_tokens=False).ids
        self.mark = " | " if self.drops_spaces else "\n"
        (self.mark_id,) = self.tokenizer.encode(self.mark, add_special_tokens=False).ids
        self.simple = re.compile(r" ?[^\s|]+").fullmatch
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of pieces encoded as one text, with a mark that is one id between them."""
        found = self.tokenizer.encode(self.mark.join(pieces), add_special_tokens=False).ids
        ids = np.array(found, np.uint32)
        marks = np.flatnonzero(ids == self.mark_id)
        if len(marks) != len(pieces) - 1:
            raise ValueError("a piece holds the mark between pieces")
        return np.delete(ids, marks), np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1

    def _learn(self, pieces: list[str]) -> None:
        alone = [p for p in pieces if not self.simple(p)]
        simple = [p for p in pieces if self.simple(p)]
        for at in range(0, len(simple), 8192):
            self._keep(simple[at : at + 8192], *self._joined(simple[at : at + 8192]))
        if alone:
            found = self._plain(alone)
            self._keep(alone, np.concatenate(found), np.array([len(x) for x in found], np.int64))

    def _keep(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first, total = len(self.slots), len(ids)
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + len(pieces) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self.used : self.used + total] = ids
        self.lengths[first : first + len(pieces)] = lengths
        self.starts[first : first + len(pieces)] = self.used + np.cumsum(lengths) - lengths
        self.used += total
        self.slots.update(zip(pieces, range(first, first + len(pieces)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each (null: none)."""
        # Taken, not sliced: Arrow's ascii_lower reads wrong bytes of a slice.
        texts = pc.fill_null(texts, "").cast(pa.large_string()).take(pa.array(np.arange(len(texts))))
        if self.drops_spaces:
            # A space between a letter and a mark separates what are two pieces anyway.
            pieces = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,!?;:%$*&#])", r"\1 \2")
            split, odd = pc.split_pattern(pieces, " "), np.zeros(len(texts), bool)
        else:
            odd = pc.match_substring_regex(texts, f"  | $|{_MARK}").to_numpy(zero_copy_only=False)
            split = pc.split_pattern(pc.replace_substring(texts, " ", _MARK + " "), _MARK)
        if odd.any():
            split = pc.if_else(pa.array(odd), pa.scalar([], split.type), split)
        if self.used > MAX_CACHED_IDS:
            self._clear()
        words = pc.list_flatten(split).dictionary_encode()
        names = words.dictionary.to_pylist()
        new = [w for w in names if w not in self.slots]
        self._learn(new)
        slots = np.fromiter((self.slots[w] for w in names), np.int64, len(names))[words.indices.to_numpy()]
        lengths = self.lengths[slots]
        ids = gather(self.ids, self.starts[slots], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])])
        if odd.any():
            whole = dict(zip(np.flatnonzero(odd), self._plain(texts.filter(pa.array(odd)).to_pylist()), strict=True))
            parts, at = [], 0
            for i, n in enumerate(counts):
                parts.append(whole.get(i, ids[at : at + n]))
                at += n
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, counts


def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept for the life of the Python worker."""
    key = (path, os.getpid())
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(path)
    return _ENCODERS[key]


def forget_encoders() -> None:
    """Free what this Python worker keeps of earlier encoding, for jobs that need the memory."""
    _ENCODERS.clear()
