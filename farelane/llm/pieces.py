"""Encode texts by way of the distinct pieces between their spaces.

Byte-level BPE never merges across the start of a space that follows or precedes
a visible character, so a text's ids are those of its pieces, put together.
Most pieces repeat; each is encoded once and then only looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space within a longer gap, where a text may not be cut.
_GAP = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}] (?:[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]|\z)"
_CUT = re.compile(r" (?=\S)")
#: Pieces that are encoded as one string.
_LINE = 200


class _Numbers(dict):
    """Gives each new key the next number and remembers it as new."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, key) -> int:
        n = self[key] = len(self)
        self.new.append(key)
        return n

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class PieceEncoder:
    """Encodes texts with ``encode``, which maps strings to arrays of ids.

    ``opens`` says of each id whether its text starts with a space.  The encoder
    holds up to ``capacity`` pieces and those of one call, then starts anew, so
    its memory stays bounded on any corpus."""

    def __init__(self, encode: Callable[[list[str]], Iterator[np.ndarray]], opens: np.ndarray, capacity: int = 400_000):
        self._encode, self._opens, self._capacity = encode, opens, capacity
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbers()
        self._ids, self._starts, self._lengths = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int32)

    def _learn(self) -> None:
        new, self._numbers.new = self._numbers.new, []
        if not new:
            return
        # The first piece of a text has no space before it; it is kept as a tuple.
        # Others without white space at their ends can share a string: each begins
        # with the only ids that start with a space.
        alone = np.array([type(k) is tuple or not k or k[0].isspace() or k[-1].isspace() or " " in k for k in new])
        shared = [k for k, own in zip(new, alone.tolist(), strict=True) if not own]
        lines = [" " + " ".join(shared[i : i + _LINE]) for i in range(0, len(shared), _LINE)]
        ids = [np.empty(0, np.uint32), *self._encode(lines)]
        singles = list(self._encode([k[0] if type(k) is tuple else f" {k}" for k, own in zip(new, alone.tolist(), strict=True) if own]))
        ids_shared = np.concatenate(ids)
        begins = np.flatnonzero(self._opens[ids_shared])
        starts, lengths = np.empty(len(new), np.int64), np.empty(len(new), np.int32)
        starts[~alone], lengths[~alone] = begins, np.diff(begins, append=len(ids_shared))
        own = np.array([len(x) for x in singles], np.int64)
        starts[alone], lengths[alone] = len(ids_shared) + np.cumsum(own) - own, own
        self._starts = np.concatenate([self._starts, len(self._ids) + starts])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids_shared, *singles])

    def encode(self, texts: pa.Array, chars: int = 2 << 20) -> Iterator[np.ndarray]:
        """The ids of each text (none may be null), in order.  All new pieces are
        learned together; ids are put together for ``chars`` bytes of text at a time."""
        if len(self._numbers) > self._capacity:
            self._clear()
        pieces = pc.split_pattern(texts, " ")
        ends = pieces.offsets.to_numpy()
        flat = pieces.flatten()
        coded = flat.dictionary_encode()
        numbers = self._numbers.of(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        numbers[ends[:-1] - ends[0]] = self._numbers.of([(p,) for p in flat.take(pa.array(ends[:-1] - ends[0])).to_pylist()])
        del pieces, flat, coded
        of_text = np.split(numbers, ends[1:-1] - ends[0])
        for i in np.flatnonzero(pc.match_substring_regex(texts, _GAP).to_numpy(zero_copy_only=False)).tolist():
            first, *rest = _CUT.split(texts[i].as_py())
            of_text[i] = self._numbers.of([(first,), *rest])
        self._learn()
        for lo, hi in in_blocks(pc.binary_length(texts).to_pylist(), chars):
            block = np.concatenate(of_text[lo:hi])
            lengths = self._lengths[block]
            sums = np.concatenate([[0], np.cumsum(lengths)])
            yield from np.split(
                gather(self._ids, self._starts[block], lengths), sums[np.cumsum([len(x) for x in of_text[lo : hi - 1]], dtype=int)]
            )


def in_blocks(sizes: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Cut 0..len(sizes) into ranges of total size up to ``most``, or of one item."""
    lo, total = 0, 0
    for i, size in enumerate(sizes):
        if i > lo and total + size > most:
            yield lo, i
            lo, total = i, 0
        total += size
    if lo < len(sizes):
        yield lo, len(sizes)
