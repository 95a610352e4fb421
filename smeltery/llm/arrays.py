"""Numpy helpers for working on the bytes of many texts at once inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UINT64_BYTES = 8
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(UINT64_BYTES + 1)], np.uint64
)


class WordBatch(NamedTuple):
    """The words of several texts in a row. Those of text ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]``."""

    hashes: np.ndarray
    first_cells: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def stems(self, length: int) -> np.ndarray:
        """The hashes of the words' first bytes, at most a cell of them."""
        return mix64(self.first_cells & _PREFIX_MASKS[length])


def iter_text_chunks(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``max_bytes``, which bounds the arrays that are made from them."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy()) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(cuts, cuts[1:]))


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 of the texts, each after a line feed and with a cell of them at the end, and where those begin."""
    pieces = texts.cast(pa.binary()).to_pylist()
    return b"\n".join([b"", *pieces, b"\n" * UINT64_BYTES]), np.cumsum(
        [0, *(len(piece) + 1 for piece in pieces)]
    )


def sliding_uint64_view(data: bytes | np.ndarray, byte_order: str = "<") -> np.ndarray:
    """A view of the eight bytes from each position as a number."""
    return np.ndarray(
        max(0, len(data) - UINT64_BYTES + 1), f"{byte_order}u8", data, strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a position ``i`` and a step below ``counts[i]``."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) - (np.cumsum(counts, dtype=np.int64) - counts)[owners],
    )


def hash_words(texts: pa.Array) -> WordBatch:
    """Lower-cased runs of letters and digits. In Chinese and Japanese, each character is a word."""
    raw, text_starts = flatten_to_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(raw, np.uint8)
    in_word = np.frombuffer(bytearray(raw.translate(_IS_WORD_BYTE)), bool)

    # Punctuation and spaces beyond ASCII: U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    leads = np.flatnonzero(data >= 0xC2)
    short_marks = leads[data[leads] == 0xC2]
    long_marks = leads[(data[leads] | 1 == 0xE3) & (data[leads + 1] == 0x80)]
    in_word[
        np.concatenate(
            [short_marks, short_marks + 1, long_marks, long_marks + 1, long_marks + 2]
        )
    ] = False
    joined = in_word[:-1] & in_word[1:]
    ideographs = leads[(data[leads] >= 0xE3) & (data[leads] <= 0xE9)]
    joined[ideographs - 1] = joined[ideographs + 2] = False

    starts = np.flatnonzero(in_word[1:] & ~joined) + 1
    lengths = np.flatnonzero(in_word[:-1] & ~joined) + 1 - starts
    first_cells = (
        sliding_uint64_view(raw)[starts]
        & _PREFIX_MASKS[np.minimum(lengths, UINT64_BYTES)]
    )
    hashes = first_cells.copy()
    longer = np.flatnonzero(lengths > UINT64_BYTES)
    which, cell = ranges((lengths[longer] - 1) // UINT64_BYTES)
    word = longer[which]
    offset = (cell + 1) * UINT64_BYTES
    further = (
        sliding_uint64_view(raw)[starts[word] + offset]
        & _PREFIX_MASKS[np.minimum(lengths[word] - offset, UINT64_BYTES)]
    )
    np.add.at(hashes, word, mix64(further + offset.astype(np.uint64) * GOLDEN_GAMMA))
    return WordBatch(
        mix64(hashes), first_cells, lengths, np.searchsorted(starts, text_starts)
    )
