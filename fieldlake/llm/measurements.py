"""Text statistics shared by the quality rules and the classifier."""

from __future__ import annotations

import string

import numpy as np

from fieldlake.llm.arrays import coverage_mask, salt_hashes, segment_sums
from fieldlake.llm.texts import (
    WHITE_SPACE,
    Texts,
    WordBlock,
    make_byte_mask,
    hash_windows,
)

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in eight-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_exclamations": "exclamation marks",
    "n_letterless_words": "words without a letter; any non-ASCII character counts as one",
    "n_short_words": "words of up to three bytes, which are mostly function words",
    "n_stutters": "words that equal the word before",
}

_REPEAT_WINDOW = 8
_SHORT_WORD_BYTES = 3
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTERS = make_byte_mask([*string.ascii_letters.encode(), *range(0x80, 0x100)])
_COUNTED_BYTES = {
    "word_chars": make_byte_mask(
        set(range(256)) - set(WHITE_SPACE + _CONTINUATION_BYTES)
    ),
    "n_symbols": make_byte_mask(b"#*$%&|<>"),
    "n_capitals": make_byte_mask(string.ascii_uppercase.encode()),
    "n_exclamations": make_byte_mask(b"!"),
}


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Compute all ``MEASUREMENTS`` for each text in a block. All are zero for an empty text."""
    words = texts.words()
    has_letter = np.logical_or.reduceat(
        texts.translated(_LETTERS).view(bool), words.starts
    )
    repeats_previous = np.zeros(len(words), bool)
    bigram_starts = words.window_starts(2)
    repeats_previous[bigram_starts + 1] = (
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    )
    word_masks = {
        "n_repeat_words": _repeated_window_mask(words),
        "n_letterless_words": ~has_letter,
        "n_short_words": words.ends - words.starts <= _SHORT_WORD_BYTES,
        "n_stutters": repeats_previous,
    }
    counts = {"n_words": words.counts, **_count_lines(texts, words)}
    for name, byte_mask in _COUNTED_BYTES.items():
        counts[name] = segment_sums(texts.translated(byte_mask), texts.offsets)
    return counts | {
        name: segment_sums(mask, words.offsets) for name, mask in word_masks.items()
    }


def _count_lines(texts: Texts, words: WordBlock) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    row_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    _, first_indices = np.unique(
        salt_hashes(texts.hashes(starts, ends), row_indices), return_index=True
    )
    n_lines = np.bincount(row_indices, minlength=len(texts))
    n_distinct = np.bincount(row_indices[first_indices], minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _repeated_window_mask(words: WordBlock) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    keys = salt_hashes(
        hash_windows(words.hashes, _REPEAT_WINDOW)[starts], words.row[starts]
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    return coverage_mask(repeated_starts, repeated_starts + _REPEAT_WINDOW, len(words))
