"""Words, word hashes and word windows of whole Arrow batches, in numpy.

A text is cut into words by a table of 256 flags, one per UTF-8 byte. All words
of a batch are hashed at once, so no Python runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Texts are worked on in slices of about this many bytes (a longer text is a slice of its own).
SLICE_BYTES = 1 << 20

_BYTE = np.arange(256)
#: Words are runs of anything but ASCII blanks.
SPACED = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALNUM = (
    ((_BYTE >= 0x30) & (_BYTE <= 0x39))
    | ((_BYTE >= 0x41) & (_BYTE <= 0x5A))
    | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
    | (_BYTE >= 0x80)
)
_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE)

_ODD = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base % 2**64, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, from one running sum."""
    size = 1 << max(16, int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_ODD, size)[: len(values)], out=total[1:])
    back = _powers(pow(_ODD, -1, 2**64), size)
    return mix((total[ends] - total[starts]) * back[starts])


@dataclass
class Words:
    """The words of several texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lower: bool

    @classmethod
    def of(cls, texts: pa.Array, letters: np.ndarray, lower: bool) -> Words:
        data, offsets = text_bytes(texts)
        inside = letters[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        before[offsets] = False
        after[offsets] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return cls(data, offsets, np.searchsorted(starts, offsets), starts, ends, lower)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hashes_by(_CODES)

    def hashes_by(self, codes: np.ndarray) -> np.ndarray:
        """Hash of each word, given a number for each byte."""
        codes = codes[_LOWER] if self.lower else codes
        out, at = np.zeros(len(self.starts), np.uint64), 0
        while at < len(out):  # in pieces, so that a very long text needs no more memory than others
            low = self.starts[at]
            end = max(at + 1, int(np.searchsorted(self.ends, low + SLICE_BYTES, "right")))
            part = codes[self.data[low : self.ends[end - 1]]]
            out[at:end] = span_hashes(part, self.starts[at:end] - low, self.ends[at:end] - low)
            at = end
        return out

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; see :meth:`whole`."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        return span_hashes(self.hashes, at, at + size)

    def whole(self, size: int) -> np.ndarray:
        """Whether the window from each word on lies in one text."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        return at + size <= self.first[1:][self.text[: len(at)]]

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def spans(self, marked: np.ndarray) -> pa.Array:
        """Runs of marked words as byte spans ``(start, end)`` within each text."""
        edge = np.zeros(len(marked) + 1, bool)
        edge[self.first] = True
        before = np.concatenate([[False], marked[:-1]]) if len(marked) else marked
        after = np.concatenate([marked[1:], [False]]) if len(marked) else marked
        head = np.flatnonzero(marked & (~before | edge[:-1]))
        tail = np.flatnonzero(marked & (~after | edge[1:]))
        base = self.offsets[self.text[head]] if len(head) else head
        cuts = np.searchsorted(head, self.first).astype(np.int32)
        pairs = pa.StructArray.from_arrays(
            [pa.array(self.starts[head] - base, pa.int64()), pa.array(self.ends[tail] - base, pa.int64())],
            ["start", "end"],
        )
        return pa.ListArray.from_arrays(pa.array(cuts), pairs)

    def covered(self, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether each word lies in one of the word windows that start at ``at``."""
        depth = np.zeros(len(self.starts) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + size, -1)
        return np.cumsum(depth[:-1]) > 0

    def inside(self, spans: pa.Array) -> np.ndarray:
        """Whether each word lies in its text's byte spans; a null list has none."""
        flat = spans.flatten()
        text = np.repeat(np.arange(len(spans)), np.asarray(spans.value_lengths().fill_null(0)))
        head = np.searchsorted(self.starts, np.asarray(flat.field("start")) + self.offsets[text])
        tail = np.searchsorted(self.starts, np.asarray(flat.field("end")) + self.offsets[text])
        return self.covered(head, tail - head)

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """Number of marked words in each text."""
        total = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(total[self.first])


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; a null text has no bytes."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, at, data = texts.buffers()
    if at is None or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(at, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut(text: bytes, spans: Iterable[dict]) -> bytes:
    """The text without the given byte spans; a blank stands for each."""
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : span["start"]])
        at = span["end"]
    return b" ".join([*kept, text[at:]])


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``size`` bytes of text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, min(end, batch.num_rows) - at)
            at = end


def with_columns(
    df: DataFrame, text: str, fields: list[T.StructField], make: Callable[[pa.RecordBatch], list], size: int = SLICE_BYTES
) -> DataFrame:
    """Add columns that ``make`` computes from slices of rows; columns of the same names are replaced."""
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, size):
            columns = [part.column(f.name) for f in kept] + make(part)
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in [*kept, *fields]])

    return df.mapInArrow(run, T.StructType([*kept, *fields]))


def signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))
