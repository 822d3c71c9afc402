"""Approximate substring search with a q-gram filter; see Rasmussen, Stoye and Myers (2006).

By the q-gram lemma, a passage of n characters and any text within k edits of it share at least
``n + 1 - q (k + 1)`` q-grams, all on k + 1 adjacent diagonals. Counting shared q-grams in overlapping bands of
diagonals therefore gives no false negatives, and only bands that reach this threshold are aligned. Hits are
counted in a sliding window along each band, so a pattern is indexed once for its passages at all offsets.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Separator between texts. It is outside the Unicode range, so it never matches a character.
GAP = 0x110000

_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 21
_CODES_AT_ONCE = 1 << 18


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Return a 32-bit hash of each q-gram. Collisions can cause extra alignments but never a missed match."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


class _Candidates(NamedTuple):
    """Passages to verify, with their text bounds and their starts on the band's first diagonal and a hit's diagonal."""

    pattern: np.ndarray
    offset: np.ndarray
    band_start: np.ndarray
    hit_start: np.ndarray
    text_start: np.ndarray
    text_end: np.ndarray

    def take(self, selector: np.ndarray) -> "_Candidates":
        return self._make(column[selector] for column in self)

    def read(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the codes at ``positions`` (one column per candidate), or ``GAP`` outside the candidate's text."""
        return np.where(
            (positions >= self.text_start) & (positions < self.text_end),
            codes.take(positions, mode="clip"),
            GAP,
        )


class QGramIndex:
    """A q-gram index over one or more patterns. Each edit budget must leave the q-gram threshold positive.

    A pattern's passages are all its substrings of the length given in ``lengths``, by default just the whole
    pattern. They are numbered by pattern and then by offset, starting at the pattern's entry in ``first_passages``.
    """

    def __init__(
        self,
        patterns: Sequence[np.ndarray],
        budgets: Sequence[int],
        q: int,
        lengths: Sequence[int] | None = None,
    ) -> None:
        self.q = q
        self.sizes = np.array([len(pattern) for pattern in patterns])
        self.lengths = self.sizes if lengths is None else np.array(lengths)
        self.budgets = np.array(budgets)
        self.bounds = self.lengths + 1 - q * (self.budgets + 1)
        self.longest_match = int((self.lengths + self.budgets).max())
        self.n_passages = self.sizes - self.lengths + 1
        self.first_passages = np.cumsum(self.n_passages) - self.n_passages
        self.codes, self.first_codes = (
            np.concatenate(patterns),
            np.cumsum(self.sizes) - self.sizes,
        )

        hashes = np.concatenate([gram_hashes(pattern, q) for pattern in patterns])
        order = np.argsort(hashes, kind="stable")
        self.owners, self.offsets = (
            part[order].astype(np.int32) for part in _expand_counts(self.sizes - q + 1)
        )
        self.grams, self.starts, self.counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self.shift = np.uint32(max(28 - len(self.grams).bit_length(), 6))
        self.present = np.zeros(1 << (32 - int(self.shift)), bool)
        self.present[self.grams >> self.shift] = True

    def search(
        self, codes: np.ndarray, base_offset: int = 0
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``passage, start, end, edits`` for a passage's best alignment in each band that contains a match.

        Matches never span a ``GAP``.
        """
        hashes = gram_hashes(codes, self.q)
        positions = np.flatnonzero(self.present.take(hashes >> self.shift))
        slots = np.searchsorted(self.grams, hashes[positions]).clip(
            max=len(self.grams) - 1
        )
        is_indexed = self.grams[slots] == hashes[positions]
        positions = positions[is_indexed]
        slots = slots[is_indexed]
        if (
            self.counts[slots].sum() > _HITS_AT_ONCE
            and len(codes) > 4 * self.longest_match
        ):
            middle = len(codes) // 2
            yield from self.search(codes[: middle + self.longest_match], base_offset)
            yield from self.search(codes[middle:], base_offset + middle)
            return
        candidates = self._candidates(codes, positions, slots)
        size_classes = np.frexp(self.lengths[candidates.pattern])[1]
        for size_class in np.unique(size_classes).tolist():
            class_indices = np.flatnonzero(size_classes == size_class)
            batch_size = max(_CODES_AT_ONCE >> size_class, 1)
            for batch_start in range(0, len(class_indices), batch_size):
                batch = candidates.take(
                    class_indices[batch_start : batch_start + batch_size]
                )
                spans, edits = self._verify(codes, batch)
                passages = self.first_passages[batch.pattern] + batch.offset
                alignments = np.vstack(
                    (
                        passages,
                        base_offset + spans.clip(batch.text_start, batch.text_end),
                        edits,
                    )
                )
                yield from zip(
                    *alignments[:, edits <= self.budgets[batch.pattern]].tolist()
                )

    def _candidates(
        self, codes: np.ndarray, positions: np.ndarray, slots: np.ndarray
    ) -> _Candidates:
        """Find the (passage, band) pairs that meet the q-gram threshold. A band is two cells of k + 1 diagonals."""
        position_indices, ordinals = _expand_counts(self.counts[slots])
        entries = self.starts[slots][position_indices] + ordinals
        patterns = self.owners[entries]
        offsets = self.offsets[entries]
        diagonals = positions[position_indices] - offsets
        gaps = np.concatenate(([-1], np.flatnonzero(codes == GAP), [len(codes)]))
        text_ids = np.searchsorted(gaps, positions)[position_indices]
        pair_ids = np.unique(text_ids << 32 | patterns, return_inverse=True)[1]
        cells = diagonals // (self.budgets[patterns] + 1)
        hits, bands, in_second_cell = _filter_band_hits(
            (pair_ids << 32) + cells, self.bounds[patterns]
        )

        # Count each passage from its first hit: it must start after the previous hit and extend to the hit that
        # meets its threshold. Keys from different bands are too far apart for any passage to span.
        hit_keys, order = np.unique(bands << 32 | offsets[hits], return_index=True)
        hits = hits[order]
        in_second_cell = in_second_cell[order]
        pattern, offset = patterns[hits], offsets[hits]
        threshold_keys = np.append(hit_keys, 1 << 62).take(
            np.arange(len(hit_keys)) + self.bounds[pattern] - 1, mode="clip"
        )
        slack = self.lengths[pattern] - self.q - (threshold_keys - hit_keys)
        min_offset = np.maximum(
            offset - np.minimum(slack, np.diff(hit_keys, prepend=-1) - 1), 0
        )
        max_offset = np.minimum(offset, self.n_passages[pattern] - 1)
        selected, ordinals = _expand_counts(np.maximum(max_offset - min_offset + 1, 0))

        hits = hits[selected]
        pattern = pattern[selected]
        offset = min_offset[selected] + ordinals
        band_diagonal = (cells[hits] - in_second_cell[selected]) * (
            self.budgets[pattern] + 1
        )
        text_id = text_ids[hits]
        return _Candidates(
            pattern,
            offset,
            band_diagonal + offset,
            diagonals[hits] + offset,
            gaps[text_id - 1] + 1,
            gaps[text_id],
        )

    def _verify(
        self, codes: np.ndarray, batch: _Candidates
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans and edit distances of a batch of candidates. Exact matches skip alignment."""
        lengths = self.lengths[batch.pattern]
        rows = np.arange(lengths.max())[:, None]
        passage_codes = self.codes.take(
            self.first_codes[batch.pattern] + batch.offset + rows, mode="clip"
        )
        has_mismatch = (
            (batch.read(codes, batch.hit_start + rows) != passage_codes)
            & (rows < lengths)
        ).any(axis=0)
        alignments = np.vstack(
            (batch.hit_start, batch.hit_start + lengths, np.zeros_like(lengths))
        )
        if has_mismatch.any():
            alignments[:, has_mismatch] = self._align(
                codes,
                batch.take(has_mismatch),
                passage_codes.compress(has_mismatch, axis=1),
            )
        return alignments[:2], alignments[2]

    def _align(
        self, codes: np.ndarray, batch: _Candidates, passage_codes: np.ndarray
    ) -> np.ndarray:
        """Align each full passage within its band, widened by k on both sides, and return its start, end and edits.

        Each dynamic programming cell stores ``edits * width`` plus the diagonal on which its alignment started.
        """
        lengths = self.lengths[batch.pattern]
        budgets = self.budgets[batch.pattern]
        width = 4 * int(budgets.max()) + 2
        window_start = batch.band_start - budgets
        offsets = np.arange(len(passage_codes) + width)[:, None]
        text = np.where(
            offsets <= lengths + 4 * budgets,
            batch.read(codes, window_start + offsets),
            GAP,
        )
        edit_cost = np.min_scalar_type((len(offsets) + 2) * width).type(width)
        cells = np.tile(np.arange(width, dtype=edit_cost.dtype)[:, None], len(lengths))
        for row in range(lengths.max()):
            next_cells = cells + edit_cost * (
                text[row : row + width] != passage_codes[row]
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            for power in range(int(budgets.max()).bit_length()):
                shift = 1 << power
                np.minimum(
                    next_cells[shift:],
                    next_cells[:-shift] + shift * edit_cost,
                    out=next_cells[shift:],
                )
            cells = (
                next_cells
                if row < lengths.min()
                else np.where(row < lengths, next_cells, cells)
            )
        edits, start_diagonal = np.divmod(cells.min(axis=0).astype(np.int64), width)
        return np.vstack(
            (
                window_start + start_diagonal,
                window_start + cells.argmin(axis=0) + lengths,
                edits,
            )
        )


def _filter_band_hits(
    cells: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index, band and second-cell flag of each hit whose band meets the threshold."""
    unique_cells, cell_indices, cell_counts = np.unique(
        cells, return_inverse=True, return_counts=True
    )
    follows_previous = np.diff(unique_cells, prepend=unique_cells[:1]) == 1
    band_counts = cell_counts + np.roll(cell_counts * follows_previous, -1)
    first_cell_hits = np.flatnonzero(band_counts[cell_indices] >= thresholds)
    second_cell_hits = np.flatnonzero(
        follows_previous[cell_indices] & (band_counts[cell_indices - 1] >= thresholds)
    )
    hits = np.concatenate((first_cell_hits, second_cell_hits))
    in_second_cell = np.repeat([0, 1], [len(first_cell_hits), len(second_cell_hits)])
    return hits, cell_indices[hits] - in_second_cell, in_second_cell


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based ordinal of each repetition."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]
