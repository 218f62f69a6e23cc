"""Cut texts into pieces that a tokenizer treats independently, and encode each distinct piece once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from crease.llm.shingles import run_hashes

PART_BYTES = 1 << 21
KNOWN = 700_000   # distinct pieces remembered by a task before it starts anew

_BYTE = np.arange(256)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_PLAIN = ~_SPACE & (_BYTE < 128)
_LETTER = _PLAIN & np.array([chr(k).isalpha() for k in range(256)])
_MARK = _PLAIN & ~np.array([chr(k).isalnum() for k in range(256)])
# bytes after a space that are surely no white space: those of Unicode spaces begin with C2, E1, E2 or E3
_SOLID = ~_SPACE & ~np.isin(_BYTE, [0xC2, 0xE1, 0xE2, 0xE3])
_VALUES = np.arange(1, 257, dtype=np.uint64)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _VALUES + np.uint64(32), _VALUES)


def cut_pieces(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Edges of pieces that a tokenizer splits and encodes alike alone and in place.

    ``begins`` holds where the texts begin, and the end. Besides there, cuts lie
    before a space and the word after it, between a letter and a punctuation
    mark or white space after it, and after a single line break or tab. Only
    characters of one byte and Latin letters with accents are judged; where
    others stand, a piece is longer.
    """
    before, after = data[:-1], data[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (before == 32) & _SOLID[after]
    letter = _LETTER[before]
    letter[1:] |= (data[:-2] == 0xC3) & ~np.isin(data[1:-1], [0x97, 0xB7])
    cut[1:-1] |= letter & (_MARK | _SPACE)[after]
    cut[1:-1] |= _PLAIN[before] & _SPACE[after]
    cut[2:-1] |= _PLAIN[data[:-2]] & _SPACE[data[1:-1]] & (data[1:-1] != 32) & _SOLID[data[2:]]
    cut[begins] = True
    return np.flatnonzero(cut)


def gather(flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[begin:begin + size]`` one after another."""
    place = np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    return flat[place + np.arange(len(place))]


class PieceEncoder:
    """Encodes texts piece by piece.

    ``encode`` turns new pieces into their ids, one piece after another, and
    the number of ids of each. With ``loose`` the tokenizer is one that ignores
    case and the space before a word, so pieces that differ in these are one.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], loose: bool = False):
        self.encode, self.loose = encode, loose
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _rows(self, hashes: np.ndarray, piece: Callable[[int], str]) -> np.ndarray:
        rows = np.fromiter((self.known.get(h, -1) for h in hashes.tolist()), np.int64, len(hashes))
        new = np.flatnonzero(rows < 0)
        if len(new):
            flat, sizes = self.encode([piece(k) for k in new.tolist()])
            rows[new] = np.arange(len(self.sizes), len(self.sizes) + len(new))
            self.known.update(zip(hashes[new].tolist(), rows[new].tolist()))
            self.flat, self.sizes = np.concatenate([self.flat, flat.astype(np.uint32)]), np.concatenate([self.sizes, sizes])
        return rows

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null is an empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART_BYTES, "right")) - 1)
            data, begins = raw[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
            yield from self._part(data, begins)
            first = last

    def _part(self, data: np.ndarray, begins: np.ndarray) -> Iterator[np.ndarray]:
        if not len(data):
            yield from (np.zeros(0, np.uint32) for _ in begins[1:])
            return
        if len(self.known) > KNOWN:
            self.forget()
        edges = cut_pieces(data, begins)
        starts, ends = edges[:-1], edges[1:]
        inner = starts + (data[starts] == 32) if self.loose else starts
        code, hashes = pd.factorize(run_hashes(data, inner, ends, _LOWER if self.loose else _VALUES))
        first = np.zeros(len(hashes), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        raw = data.tobytes()
        rows = self._rows(hashes, lambda k: raw[starts[first[k]]: ends[first[k]]].decode("utf-8"))
        sizes = self.sizes[rows][code]
        ids = gather(self.flat, (np.cumsum(self.sizes) - self.sizes)[rows][code], sizes)
        upto = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, begins)]
        for a, b in zip(upto[:-1], upto[1:]):
            yield ids[a:b]
