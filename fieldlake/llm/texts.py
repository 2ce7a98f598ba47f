"""Vectorised tokenisation and hashing of text blocks stored as contiguous UTF-8 buffers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldlake.llm.arrays import expand_segments, mix64, counts_to_offsets, salt_hashes


def make_byte_mask(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    byte_set = set(byte_values)
    return bytes(byte in byte_set for byte in range(256))


WHITE_SPACE = b" \t\n\v\f\r"

# Word byte masks: everything except ASCII whitespace, or ASCII alphanumerics plus non-ASCII bytes.
NON_SPACE = make_byte_mask(byte for byte in range(256) if byte not in WHITE_SPACE)
ALPHANUMERIC = make_byte_mask(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)

LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


class Texts:
    """Texts concatenated in ``data``, each followed by a newline. Nulls are treated as empty."""

    def __init__(self, column: pa.Array):
        self.column = column.cast(pa.string())
        terminated = pc.binary_join_element_wise(self.column.fill_null(""), "", "\n")
        self.offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = terminated.buffers()[2][: self.offsets[-1]].to_pybytes()

    def __len__(self) -> int:
        return len(self.column)

    @cached_property
    def lower(self) -> Texts:
        """The texts with ASCII letters lowercased. Byte offsets are preserved."""
        return Texts(pc.ascii_lower(self.column))

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, word_mask: bytes = NON_SPACE, lower: bool = False) -> WordBlock:
        """Tokenise into runs of ``word_mask`` bytes. With ``lower``, hashes ignore ASCII case."""
        return WordBlock(self, word_mask, lower)

    @cached_property
    def eight_bytes(self) -> np.ndarray:
        """The eight bytes starting at each offset in ``data``, as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        sizes = ends - starts
        hashes = salt_hashes(
            self.eight_bytes[starts] & LOW_BYTES[np.minimum(sizes, 8)], sizes
        )
        long_idx = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_idx] - 1) // 8
        range_idx, chunk_idx = expand_segments(n_tail_chunks)
        offsets = starts[long_idx][range_idx] + 8 * (chunk_idx + 1)
        chunks = (
            self.eight_bytes[offsets]
            & LOW_BYTES[np.minimum(ends[long_idx][range_idx] - offsets, 8)]
        )
        tail_hashes = np.add.reduceat(
            salt_hashes(mix64(chunks), chunk_idx), counts_to_offsets(n_tail_chunks)[:-1]
        )
        hashes[long_idx] = mix64(hashes[long_idx] + tail_hashes)
        return hashes


class WordBlock:
    """The words of a block, indexed across all its texts. ``offsets`` marks text boundaries."""

    def __init__(self, texts: Texts, word_mask: bytes, lower: bool):
        bounds = np.flatnonzero(
            np.diff(texts.translated(word_mask).view(bool), prepend=False)
        )
        self.texts = texts
        self._hashed = texts.lower if lower else texts
        self.starts = bounds[0::2].copy()
        self.ends = bounds[1::2].copy()
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def row(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._hashed.hashes(self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that fits within a single text."""
        end_rows = self.row[size - 1 :]
        return np.flatnonzero(self.row[: len(end_rows)] == end_rows)

    def byte_range(self, row: int, first: int, end: int) -> tuple[int, int]:
        """Return the byte offsets in the block's data of a row's words ``[first, end)``."""
        base = self.offsets[row]
        return self.starts[base + first], self.ends[base + end - 1]

    def passage(self, row: int, first: int, end: int) -> bytes:
        """Return a row's words ``[first, end)``, including the separators between them."""
        return self.texts.data[slice(*self.byte_range(row, first, end))]

    def without(self, spans: list[list[tuple[int, int]]]) -> pa.Array:
        """Return the texts with their sorted, disjoint word spans removed. Nulls are preserved."""
        texts, cleaned_texts = self.texts, []
        for row, row_spans in enumerate(spans):
            span_offsets = (
                offset for span in row_spans for offset in self.byte_range(row, *span)
            )
            bounds = [texts.offsets[row], *span_offsets, texts.offsets[row + 1] - 1]
            cleaned_texts.append(
                b"".join(texts.data[a:b] for a, b in zip(bounds[0::2], bounds[1::2]))
            )
        return pa.array(
            cleaned_texts, pa.string(), mask=np.asarray(texts.column.is_null())
        )


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes by repeatedly doubling the window width."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width += step
    return hashes


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def merge_spans_per_row(column: pa.Array) -> list[list[tuple[int, int]]]:
    """Merge the spans in each row of an ``array<struct<first, end>>`` column."""
    rows = column.to_pylist()
    return [
        merge_spans((span["first"], span["end"]) for span in spans or ())
        for spans in rows
    ]


def span_sizes(spans: list[list[tuple[int, int]]]) -> list[int]:
    """Return the total length of each row's disjoint spans."""
    return [sum(end - first for first, end in row_spans) for row_spans in spans]
