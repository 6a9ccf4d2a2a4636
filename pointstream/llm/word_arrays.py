"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Used inside tasks that Spark has dealt out, where a Python loop over words would
take most of the time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about so many bytes (a longer text is a block of its own).
BLOCK_BYTES = 4_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: 64 random bits for each byte; A-Z count as a-z, white space as nothing.
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
BYTE_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]
BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.LargeStringArray]:
    """The texts in order, cut into arrays of about ``block_bytes`` each; null texts become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        yield texts.slice(first, after - first)
        first = after


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts (and the last ends)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def word_hashes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and the number of words before each text (and in all).

    Words are separated by ASCII white space; A-Z and a-z are the same.
    """
    raw, offsets = text_bytes(texts)
    codes = BYTE_CODES[raw]
    in_word = codes != 0
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    starts[edges] = in_word[edges]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    codes *= _powers(int(MULTIPLIER), len(raw))
    # A word's sum is a polynomial in the multiplier; the inverse power makes it independent of where the word stands.
    sums = np.add.reduceat(codes, at) * _powers(pow(int(MULTIPLIER), -1, 2**64), len(raw))[at]
    return mix(sums), np.searchsorted(at, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``length`` words.

    A text with fewer words has one run, all of it; a text without words has none.
    """
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for step in range(length):
        runs = runs * MULTIPLIER + words[step:step + len(runs)]
    runs = mix(runs)
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if last - first >= length:
            yield np.unique(runs[first:last - length + 1])
        else:
            whole = np.zeros(min(1, last - first), np.uint64)
            for word in words[first:last]:
                whole = whole * MULTIPLIER + word
            yield mix(whole + np.uint64(last - first))


def lanes(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts by descending length, and how many of them have a word at each place."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    return order, len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
