"""Encoding texts chunk by chunk, each different chunk once.

Byte-level tokenizers first split a text by a pattern in which a space belongs
to the word after it.  So every space before a visible character starts a new
match, and what lies between two such spaces can be encoded alone.  Texts
repeat most of their words, so the ids of each chunk are kept.  Arrow splits
the texts, finds the different chunks and joins their ids, so Python handles
each different chunk of a lot once instead of every word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE_RUN = re.compile(r" (?:\s|\Z)")


def split_chunks(text: str) -> list[str]:
    """The text cut before every space that a visible character follows; these spaces are left out."""
    parts = text.split(" ")
    if not _SPACE_RUN.search(text):
        return parts
    chunks = [parts[0]]
    for part in parts[1:]:
        if not part or part[0].isspace():
            chunks[-1] += " " + part
        else:
            chunks.append(part)
    return chunks


def _chunk_lists(texts: list[str]) -> tuple[list[int], pa.ListArray]:
    """The chunks of each text, and the numbers of the texts in the order of these lists."""
    runs = [_SPACE_RUN.search(t) is not None for t in texts]
    order = sorted(range(len(texts)), key=runs.__getitem__)
    plain = len(texts) - sum(runs)
    split = pc.split_pattern(pa.array([texts[i] for i in order[:plain]], pa.string()), " ")
    return order, pa.concat_arrays([split, pa.array([split_chunks(texts[i]) for i in order[plain:]], split.type)])


def _strings(column: pa.Array) -> list[str]:
    """The values of a column without nulls; ``to_pylist`` makes an Arrow scalar for each first, which takes ten times as long."""
    return column.to_numpy(zero_copy_only=False).tolist()


class ChunkEncoder:
    """Turns texts into the joined encodings of their chunks.

    ``encode`` takes different chunks and returns the bytes of each one's ids.
    Its second argument tells whether the chunks, joined to one text, would
    keep their ids: true for those with a leading space.  Beyond ``kept``
    chunks, 200 bytes each, the encoder starts anew.  Texts are split in lots
    of ``at_once`` characters, a longer one alone.
    """

    def __init__(self, encode: Callable[[list[str], bool], Iterable[bytes]], kept: int = 300_000, at_once: int = 1_000_000):
        self._encode, self._kept, self._at_once = encode, kept, at_once
        self._first: dict[str, bytes] = {}  # chunks that begin a text
        self._later: dict[str, bytes] = {}  # chunks after a space

    def __call__(self, texts: list[str]) -> list[bytes]:
        out, at, size = [], 0, 0
        for i, text in enumerate(texts):
            if size + len(text) > self._at_once and i > at:
                out += self._some(texts[at:i])
                at, size = i, 0
            size += len(text)
        return out + self._some(texts[at:])

    def clear(self) -> None:
        self._first.clear()
        self._later.clear()

    def _some(self, texts: list[str]) -> list[bytes]:
        if len(self._first) + len(self._later) > self._kept:
            self.clear()
        if not texts:
            return []
        order, lists = _chunk_lists(texts)
        edges = lists.offsets.to_numpy()
        chunks = lists.values.dictionary_encode()
        codes, starts = chunks.indices.to_numpy().astype(np.int64), edges[:-1]
        is_later = np.ones(len(codes), bool)
        is_later[starts] = False
        used = np.zeros(len(chunks.dictionary), bool)
        used[codes[is_later]] = True
        begins, names = _strings(lists.values.take(pa.array(starts))), _strings(chunks.dictionary.filter(pa.array(used)))
        first = list(set(begins) - self._first.keys())
        self._first.update(zip(first, self._encode(first, False)))
        known = [*map(self._later.get, names)]
        new = [i for i, ids in enumerate(known) if ids is None]
        for i, ids in zip(new, self._encode([" " + names[i] for i in new], True)):
            self._later[names[i]] = known[i] = ids

        ids = pa.array(known + [*map(self._first.__getitem__, begins)], pa.large_binary())
        codes = (np.cumsum(used) - 1)[codes]
        codes[starts] = len(names) + np.arange(len(texts))
        _, ends, joined = ids.take(pa.array(codes)).buffers()
        at = np.frombuffer(ends, np.int64)[edges].tolist()
        joined, out = memoryview(joined or b""), [b""] * len(texts)
        for i, start, end in zip(order, at, at[1:]):
            out[i] = bytes(joined[start:end])
        return out
