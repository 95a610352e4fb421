"""NumPy routines for suffix array deduplication: suffix selection, sorting and duplicate detection."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from smeltery.llm.arrays import UINT64_BYTES, GOLDEN_GAMMA, sliding_uint64_view, ranges

HEADER_FIELDS = [
    ("doc_id", "<i8"),
    ("text_hash", "<i8"),
    ("start", "<i4"),
    ("anchor", "<i2"),
    ("windows", "<i2"),
]
HEADER_BYTES = np.dtype(HEADER_FIELDS).itemsize

# Windows per chunk when selecting anchors, sized so the hashes fit in CPU cache and the positions fit in 16 bits.
_CHUNK_SIZE = 1 << 15
_POSITIONS = np.arange(2 * _CHUNK_SIZE, dtype=np.uint32)
_HASH_MULTIPLIER = np.uint32(GOLDEN_GAMMA >> 32)


class Runs(NamedTuple):
    """Entries whose contexts are not yet materialized. ``first`` is the offset of each first window in ``data``."""

    data: np.ndarray
    first: np.ndarray
    heads: np.ndarray

    @property
    def suffix_starts(self) -> np.ndarray:
        return self.first + self.heads["anchor"]

    def where(self, mask: np.ndarray) -> "Runs":
        return Runs(self.data, self.first.compress(mask), self.heads.compress(mask))


@dataclass(frozen=True)
class SparseSuffixArray:
    """A sparse suffix array for finding all duplicate windows of ``length`` bytes.

    A window's anchor is the position in it whose next ``lead`` bytes have the lowest hash (a minimizer: Roberts
    et al., 2004). Equal windows have equal anchors, so only the suffixes that start at anchors are sorted.

    An entry represents a run of ``windows`` consecutive windows that share an anchor, beginning at byte ``start``
    of the document. Their bytes are stored in ``context``, where the suffix begins at offset ``anchor``.
    """

    length: int

    @property
    def lead(self) -> int:
        return max(UINT64_BYTES, self.length * 2 // 5)

    @property
    def choices(self) -> int:
        return self.length - self.lead + 1

    @property
    def entry(self) -> np.dtype:
        return np.dtype(
            [*HEADER_FIELDS, ("context", "u1", self.length + self.choices - 1)]
        )

    def entries(self, pieces: list[tuple[int, int, int, bytes]]) -> np.ndarray:
        """Build entries from ``(doc_id, text_hash, start, text)`` chunks."""
        return self.with_contexts(self.runs(pieces))

    def runs(self, pieces: list[tuple[int, int, int, bytes]]) -> Runs:
        """Build ``entries`` without their contexts, so callers can filter before copying them."""
        doc_ids, text_hashes, starts, texts = zip(*pieces)
        sizes = np.array([len(text) for text in texts])
        offsets = np.cumsum(sizes) - sizes
        window_ends = offsets + sizes - self.length + 1
        data = np.frombuffer(b"".join([*texts, bytes(2 * self.length)]), np.uint8)

        anchors = self._anchors(data)
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[offsets] = is_run_start[window_ends] = True
        boundaries = np.flatnonzero(is_run_start)
        first_runs = np.searchsorted(boundaries, offsets)
        counts = np.searchsorted(boundaries, window_ends) - first_runs
        valid_runs = np.arange(counts.sum()) + np.repeat(
            first_runs - np.cumsum(counts) + counts, counts
        )
        run_starts = boundaries[valid_runs]

        headers = np.empty(len(run_starts), HEADER_FIELDS)
        headers["doc_id"], headers["text_hash"] = np.repeat(doc_ids, counts), np.repeat(
            text_hashes, counts
        )
        headers["start"] = run_starts + np.repeat(np.array(starts) - offsets, counts)
        headers["anchor"], headers["windows"] = (
            anchors[run_starts] - run_starts.astype(np.uint16),
            boundaries[1:][valid_runs] - run_starts,
        )
        return Runs(data, run_starts, headers)

    def with_contexts(self, runs: Runs) -> np.ndarray:
        contexts = self._contexts(runs.data, runs.first, runs.heads["windows"])
        return (
            np.hstack([runs.heads.view(np.uint8).reshape(-1, HEADER_BYTES), contexts])
            .ravel()
            .view(self.entry)
        )

    def one_per_window(self, entries: np.ndarray) -> np.ndarray:
        entry_indices, offsets = ranges(entries["windows"])
        window_entries = entries.take(entry_indices)
        window_entries["start"] += offsets
        window_entries["anchor"] -= offsets
        window_entries["windows"] = 1
        # Pad so that reading a full context from within the last entry stays in bounds.
        data = concat_entries([entries, np.zeros(1, self.entry)]).view(np.uint8)
        window_entries["context"] = self._contexts(
            data, self._context_starts(entries)[entry_indices] + offsets, 1
        )
        return window_entries

    def leads(self, entries: np.ndarray) -> np.ndarray:
        """Return the ``lead``-byte prefix of each suffix."""
        starts = self._context_starts(entries) + entries["anchor"]
        return extract_substrings(entries.view(np.uint8), starts, self.lead)

    def sort_keys(self, window_entries: np.ndarray) -> np.ndarray:
        """Build binary sort keys that order single-window entries by prefix, window and document id."""
        ids = (window_entries["doc_id"] ^ np.iinfo(np.int64).min).astype(">i8")
        parts = [
            self.leads(window_entries)[:, None],
            window_entries["context"][:, : self.length],
            ids[:, None],
        ]
        return (
            np.hstack([part.view(np.uint8) for part in parts])
            .view(f"S{self.lead + self.length + 8}")
            .ravel()
        )

    def is_later_copy(
        self, entries: np.ndarray, groups: np.ndarray | None = None
    ) -> np.ndarray:
        """Flag entries for which a document with a smaller id has an entry with identical windows."""
        key_offset = self.entry.fields["windows"][1]
        starts = np.arange(len(entries)) * entries.itemsize + key_offset
        ranks = multikey_ranks(
            entries.view(np.uint8), starts, entries.itemsize - key_offset, groups
        )
        return _is_in_later_document(ranks, entries["doc_id"])

    def repeated(self, entries: np.ndarray) -> np.ndarray:
        """Return entries with windows that also occur in a document with a smaller id, trimmed to those windows."""
        prefixes = self.leads(entries)
        candidates = _find_duplicate_candidates(prefixes)
        groups = multikey_ranks(
            prefixes.view(np.uint8), candidates * self.lead, self.lead
        )
        cross_doc_indices, groups = _find_cross_document_groups(
            groups, entries["doc_id"][candidates]
        )
        entries = entries.take(candidates[cross_doc_indices])
        is_duplicate = self.is_later_copy(entries, groups)
        remaining_indices = np.flatnonzero(~is_duplicate)
        cross_doc_indices, groups = _find_cross_document_groups(
            groups[remaining_indices], entries["doc_id"][remaining_indices]
        )
        remaining = entries.take(remaining_indices[cross_doc_indices])

        first = np.full(len(remaining), self.choices)
        last = np.full(len(remaining), -1)
        for anchor_distance, matches in self._repeated_windows(remaining, groups):
            window = remaining["anchor"][matches] - anchor_distance
            first[matches], last[matches] = np.minimum(
                first[matches], window
            ), np.maximum(last[matches], window)
        # All windows of an entry overlap, so the range from the first to the last duplicate covers no extra bytes.
        remaining["start"] += first
        remaining["windows"] = last - first + 1
        return concat_entries(
            [entries.compress(is_duplicate), remaining.compress(last >= 0)]
        )

    def _repeated_windows(
        self, entries: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (distance before the anchor, entry indices) for windows also found in a document with a smaller id.

        Windows starting ``min_dist`` to ``max_dist`` bytes before an anchor share a common substring, initially
        the prefix that defines ``groups``. Bisecting the range extends that substring, so only the added bytes are
        sorted, and an entry is pruned once no other document shares it. Eventually it covers the whole window.
        """
        data = entries.view(np.uint8)
        doc_ids = entries["doc_id"].copy()
        anchors = entries["anchor"].astype(np.int64)
        suffix_starts = self._context_starts(entries) + anchors
        last_window_dists = anchors - entries["windows"] + 1
        stack = [(0, self.choices - 1, np.arange(len(entries)), groups)]
        while stack:
            min_dist, max_dist, indices, groups = stack.pop()
            if min_dist == max_dist:
                yield min_dist, indices[_is_in_later_document(groups, doc_ids[indices])]
                continue
            mid = (min_dist + max_dist) // 2
            added_bytes = max(UINT64_BYTES, mid + 1 - min_dist)
            for low, high, offset in (min_dist, mid, self.length - mid - added_bytes), (
                mid + 1,
                max_dist,
                -mid - 1,
            ):
                in_range = np.flatnonzero(
                    (last_window_dists[indices] <= high) & (low <= anchors[indices])
                )
                candidates = indices[in_range]
                ranks = multikey_ranks(
                    data,
                    suffix_starts[candidates] + offset,
                    added_bytes,
                    groups[in_range],
                )
                cross_doc_indices, subgroups = _find_cross_document_groups(
                    ranks, doc_ids[candidates]
                )
                if len(cross_doc_indices):
                    stack.append((low, high, candidates[cross_doc_indices], subgroups))

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the low 16 bits of each window's anchor position. Hash ties resolve to the leftmost position."""
        anchors = np.empty(len(data) - self.length + 1, np.uint16)
        for start in range(0, len(anchors), _CHUNK_SIZE):
            chunk = data[start : start + _CHUNK_SIZE + self.length - 1]
            hashes = (
                np.ndarray(len(chunk) - 3, "<u4", chunk, strides=(1,))
                * _HASH_MULTIPLIER
            )
            width = 4
            while step := min(width, self.lead - width):
                hashes = hashes[:-step] * _HASH_MULTIPLIER ^ hashes[step:]
                width = width + step
            hashes &= np.uint32(0xFFFF0000)
            hashes |= _POSITIONS[: len(hashes)]
            width = 1
            while step := min(width, self.choices - width):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                width = width + step
            anchors[start : start + _CHUNK_SIZE] = hashes + (start & 0xFFFF)
        return anchors

    def _context_starts(self, entries: np.ndarray) -> np.ndarray:
        return np.arange(len(entries)) * entries.itemsize + HEADER_BYTES

    def _contexts(
        self, data: np.ndarray, starts: np.ndarray, num_windows: np.ndarray | int
    ) -> np.ndarray:
        """Extract the bytes of ``num_windows`` consecutive windows from each start, zero-padded to a fixed width."""
        width = self.entry.itemsize - HEADER_BYTES
        masks = np.tri(self.choices + 1, width, self.length - 2, np.uint8)
        contexts = (
            extract_substrings(data, starts, width).view(np.uint8).reshape(-1, width)
        )
        contexts *= masks.take(num_windows, axis=0)
        return contexts


def multikey_ranks(
    data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Rank each ``length``-byte substring by how many others sort before it, ordering by ``groups`` first.

    Uses multikey quicksort (Bentley and Sedgewick, 1997) on eight bytes at a time. Each partition is split
    three ways around a pivot element's next bytes. NumPy's quicksort further splits the smaller and greater sides
    by the same bytes, so they are read only once, and only tied elements advance to the following bytes.
    Each step is vectorized across all partitions, and a partition's id is the rank of its first element.
    """
    words = sliding_uint64_view(data, ">")
    count = len(starts)
    if groups is None:
        ranks = np.zeros(count, np.int64)
        active = np.arange(count)
    else:
        sizes = np.bincount(groups)
        ranks = (np.cumsum(sizes) - sizes)[groups]
        active = np.flatnonzero(sizes[groups] > 1)
    part = ranks[active]
    starts = starts[active]
    pivots = np.empty(count, np.uint64)
    for depth in range(0, length, UINT64_BYTES):
        if not len(active):
            break
        keys = words[min(depth, length - UINT64_BYTES) :][starts].astype(np.uint64)
        pivots[part] = keys
        mismatches = np.flatnonzero(keys != pivots[part])
        if not len(mismatches):
            continue
        ranks[active] = part = _refine_partitions(part, keys, pivots, mismatches)
        tied = np.flatnonzero((np.bincount(part) > 1)[part])
        active = active[tied]
        part = part[tied]
        starts = starts[tied]
    return ranks


def extract_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the ``length``-byte substring at each start offset."""
    return np.ndarray(max(0, len(data) - length + 1), f"S{length}", data, strides=(1,))[
        starts
    ]


def concat_entries(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate entry arrays as raw bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """A faster stable ``argsort`` for integers from 0 to 2 ** 31 - 1."""
    packed = values << 32 | np.arange(len(values))
    packed.sort()
    return packed & 0xFFFFFFFF


def _find_duplicate_candidates(strings: np.ndarray) -> np.ndarray:
    """Return the indices of strings that share a hash. The rest cannot be duplicates and need no sorting."""
    words = sliding_uint64_view(strings.view(np.uint8))
    width = strings.itemsize
    hashes = np.zeros(len(strings), np.uint64)
    for offset in range(0, width, UINT64_BYTES):
        hashes = (
            hashes ^ hashes >> 32 ^ words[min(offset, width - UINT64_BYTES) :: width]
        ) * GOLDEN_GAMMA
    hashes = (hashes >> 33).view(np.int64)
    order = stable_argsort(hashes)
    equals_next = np.diff(hashes[order], append=-1) == 0
    return order.compress(equals_next | np.roll(equals_next, 1))


def _refine_partitions(
    part: np.ndarray, keys: np.ndarray, pivots: np.ndarray, mismatches: np.ndarray
) -> np.ndarray:
    """Return each element's partition id after splitting by ``keys``. Only the pivot ``mismatches`` are sorted."""
    order = mismatches[np.argsort(keys[mismatches], kind="quicksort")]
    if part.any():
        order = order[stable_argsort(part[order])]
    sorted_part = part[order]
    sorted_keys = keys[order]
    positions = np.arange(len(order))
    is_new_part = np.append(True, sorted_part[1:] != sorted_part[:-1])
    is_new_key = is_new_part | np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    mismatch_ranks = np.maximum.accumulate(
        positions * is_new_key
    ) - np.maximum.accumulate(positions * is_new_part)

    is_greater = sorted_keys > pivots[sorted_part]
    num_equal = np.bincount(part, minlength=len(pivots)) - np.bincount(
        sorted_part, minlength=len(pivots)
    )
    refined_part = (
        part
        + np.bincount(sorted_part.compress(~is_greater), minlength=len(pivots))[part]
    )
    refined_part[order] = (
        sorted_part + mismatch_ranks + is_greater * num_equal[sorted_part]
    )
    return refined_part


def _is_in_later_document(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    doc_ids = np.ascontiguousarray(doc_ids)
    min_doc_ids = np.full(ranks.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return doc_ids > min_doc_ids[ranks]


def _find_cross_document_groups(
    groups: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of elements in groups that span multiple documents, and their renumbered group ids."""
    is_cross_doc = np.zeros(groups.max(initial=0) + 1, bool)
    is_cross_doc[groups.compress(_is_in_later_document(groups, doc_ids))] = True
    indices = np.flatnonzero(is_cross_doc[groups])
    return indices, np.cumsum(is_cross_doc)[groups[indices]] - 1
