"""Fast encoding of whole texts with a byte-level BPE tokenizer.

Byte-level BPE encodes the pieces between certain borders one by one, and most
pieces occur again and again.  Borders between plain letters, digits, signs
and white space are found with numpy; every different piece is encoded once by
the tokenizer itself and remembered.  Stretches with anything else, such as
apostrophes or other scripts, are handed to the tokenizer as they are.  The
strings of added tokens are pieces of their own.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from ledgerlake.llm.words import hash_spans, text_groups

# Different pieces that a task remembers before it starts afresh.
MEMORY = 1_500_000

_LETTER, _DIGIT, _SIGN, _SPACE, _BREAK, _OTHER = range(6)
_CLASS = np.full(256, _OTHER, dtype=np.uint8)
_CLASS[33:127] = _SIGN
_CLASS[ord("0"):ord("9") + 1] = _DIGIT
_CLASS[ord("A"):ord("Z") + 1] = _LETTER
_CLASS[ord("a"):ord("z") + 1] = _LETTER
_CLASS[ord("'")] = _OTHER
_CLASS[ord(" ")] = _SPACE
_CLASS[9:14] = _BREAK


def _byte_classes(raw: np.ndarray) -> np.ndarray:
    """Class of each byte; the letters of U+00C0 to U+017F count as letters."""
    kind = _CLASS[raw]
    lead = np.flatnonzero((raw >= 0xC3) & (raw <= 0xC5))
    lead = lead[lead + 1 < len(raw)]
    follow = raw[lead + 1]
    lead = lead[(raw[lead] != 0xC3) | ((follow != 0x97) & (follow != 0xB7))]   # not the signs for times and divided by
    kind[lead] = _LETTER
    kind[lead + 1] = _LETTER
    return kind


def piece_starts(offsets: np.ndarray, raw: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Byte positions at which the texts of a group can be cut without changing their ids.

    ``whole`` has the start and end of each stretch that is one piece; the
    tokenizer treats what stands before and after it as texts of their own.
    """
    size = len(raw)
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    edge[whole.ravel()] = True
    edge = edge[:size]
    kind = _byte_classes(raw)
    before = np.append(np.uint8(_OTHER), kind[:-1])
    white = (kind == _SPACE) | (kind == _BREAK)
    white_before = (before == _SPACE) | (before == _BREAK)
    last = np.append(edge[1:], True)                       # last byte of its text
    white_after = np.append(white[1:], False)
    # White space starts a piece after other characters; of several, the last
    # one before a word stands alone or, if it is a space, belongs to the word.
    start = white & (~white_before | (~white_after & ~last))
    start |= ~white & (kind != before) & (before != _SPACE)
    start |= edge
    odd = np.flatnonzero(kind == _OTHER)
    if len(odd):
        known = (before == _LETTER) | (before == _DIGIT) | (before == _SIGN)
        safe = np.flatnonzero((white & known) | edge)
        block = np.searchsorted(safe, odd, side="right") - 1
        inner = np.zeros(len(safe), dtype=bool)
        inner[block] = True
        keep = start[safe]
        start &= ~np.repeat(inner, np.diff(np.append(safe, size)))
        start[safe] = keep
    for begin, end in whole:
        start[begin + 1:end] = False
    return np.flatnonzero(start)


class TextEncoder:
    """Encodes text columns like the tokenizer file at ``path`` without tokens around the text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        names = sorted((token.content.encode() for token in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, names))) if names else None
        # Such tokens depend on what stands around them.
        self.bound = any(token.lstrip or token.rstrip or token.single_word for token in added)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)      # sorted
        self.places = np.zeros(0, np.int64)       # of a hash in bounds
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, offsets: np.ndarray, data: bytes) -> np.ndarray:
        """Start and end of each added token, or of each text with one if they depend on their surroundings."""
        found: list[tuple[int, int]] = []
        if self.added and self.added.search(data):
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                spans = [match.span() for match in self.added.finditer(data, begin, end)]
                found += [(begin, end)] if spans and self.bound else spans
        return np.array(found, np.int64).reshape(-1, 2)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self.hashes) + len(hashes) > MEMORY:
            self._forget()
        found = [encoding.ids for begin in range(0, len(pieces), 2048)       # encodings are large: a few at a time
                 for encoding in self.tokenizer.encode_batch(pieces[begin:begin + 2048], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        places = np.arange(len(found)) + len(self.bounds) - 1
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, lengths.sum())])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.places = np.insert(self.hashes, at, hashes), np.insert(self.places, at, places)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column in one array, and the number of ids of each text."""
        parts, counts = [np.zeros(0, np.uint32)], np.zeros(len(column), np.int64)
        for row, offsets, raw in text_groups(column):
            if not len(raw):
                continue
            data = raw.tobytes()
            starts = piece_starts(offsets, raw, self._whole(offsets, data))
            ends = np.append(starts[1:], len(raw))
            hashes, first, back = np.unique(hash_spans(raw, starts, ends), return_index=True, return_inverse=True)
            new = self._unknown(hashes)
            if len(new) and len(self.hashes) + len(new) > MEMORY:
                self._forget()
                new = np.arange(len(hashes))
            if len(new):
                self._learn(hashes[new], [data[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]])])
            place = self.places[np.searchsorted(self.hashes, hashes)][back]
            length = self.bounds[place + 1] - self.bounds[place]
            begin = np.concatenate([[0], np.cumsum(length)])
            parts.append(self.ids[np.repeat(self.bounds[place] - begin[:-1], length) + np.arange(begin[-1])])
            pieces = np.searchsorted(starts, offsets)
            counts[row:row + len(offsets) - 1] = begin[pieces[1:]] - begin[pieces[:-1]]
        return np.concatenate(parts), counts

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] != hashes)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a worker process, which keeps its pieces from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
