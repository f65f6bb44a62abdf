"""A run-length BWT index for finding the windows of a shard that also occur in an earlier document."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from labelflow.llm.buffers import (
    split_ranges,
    hash_strings,
    runs_to_mask,
    sliding_uint64_windows,
    mask_to_runs,
)
from labelflow.llm.succinct import BitVector, suffix_array

_END_OF_PART = 0
_END_OF_STRETCH = 1
_FIRST_BYTE = 2
_ALPHABET_SIZE = _FIRST_BYTE + 256
# Long patterns are split into overlapping lanes so that each vectorised step advances many lanes at once.
N_LANES = 4000
MIN_WINDOWS_PER_LANE = 32


class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at both ends of each run.

    Indexes byte ranges of ``data``, each assigned to a partition. Partitions use disjoint alphabets,
    so one index can serve many small collections and a pattern only matches within its own partition.
    Match lengths are capped at ``cap`` bytes.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        part_ids: np.ndarray,
        cap: int,
    ):
        lengths = stops - starts
        sentinels = np.where(
            np.diff(part_ids, append=-1) == 0, _END_OF_STRETCH, _END_OF_PART
        )
        source_offsets = np.repeat(stops + 1 - np.cumsum(lengths + 1), lengths + 1)
        text = (
            data.take(
                source_offsets + np.arange(len(source_offsets)), mode="clip"
            ).astype(np.uint16)
            + _FIRST_BYTE
        )
        text[np.cumsum(lengths + 1) - 1] = sentinels
        part_by_position = np.repeat(part_ids.astype(np.int32), lengths + 1)
        suffixes = suffix_array(text, part_by_position)
        bwt = (part_by_position * _ALPHABET_SIZE + text)[suffixes - 1]

        is_run_end = np.diff(bwt, append=-1) != 0
        last_rows = np.flatnonzero(is_run_end)
        first_rows = np.append(0, last_rows[:-1] + 1)
        self._cap, self._n_rows = cap, len(text)
        self._run_ends = BitVector(is_run_end)
        self._heads = bwt[first_rows]
        self._end_rows = np.stack([last_rows, first_rows]).astype(np.int32)
        self._end_samples = (suffixes[self._end_rows] - 1) % len(text) + 1
        self._by_symbol = np.sort(
            self._heads.astype(np.int64) << 32 | np.arange(len(first_rows))
        )
        order = self._by_symbol & 0xFFFFFFFF
        self._shifts = np.empty(len(order), np.int32)
        self._shifts[order] = (
            np.cumsum((last_rows + 1 - first_rows)[order]) - 1 - last_rows[order]
        )
        self._contexts = sliding_window_view(
            np.append(text, np.zeros(cap + 1, np.uint16)), cap + 1
        )

    def _nearest_run(
        self, runs: np.ndarray, positions: np.ndarray, symbols: np.ndarray
    ):
        """Pick each symbol's previous or next run by longest common prefix (LCP) with the text at the position.

        Returns the side of the run (0 for its last row, 1 for its first), the run, and the LCP length,
        which is -1 if the symbol has no run.
        """
        next_idx = np.searchsorted(self._by_symbol, symbols << 32 | runs)
        candidates = (
            self._by_symbol.take([next_idx - 1, next_idx], mode="clip") & 0xFFFFFFFF
        )
        is_mismatch = (
            self._contexts[self._end_samples[[[0], [1]], candidates]]
            != self._contexts[positions]
        )
        is_mismatch[..., -1] = True
        lcp = np.where(self._heads[candidates] == symbols, is_mismatch.argmax(-1), -1)
        side = (lcp[1] > lcp[0]).astype(np.intp)
        return (
            side,
            np.where(side, candidates[1], candidates[0]),
            np.maximum(lcp[0], lcp[1]),
        )

    def matching_statistics(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        part_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compute matching statistics for the patterns ``data[start:stop]``, right to left in lockstep.

        Each step yields the current position of every unfinished pattern and the length of the longest
        substring that starts there and occurs in the pattern's partition.
        """
        longest_first = np.argsort(starts - stops)
        starts = starts[longest_first]
        cursors = stops[longest_first]
        alphabet_offsets = (
            part_ids[longest_first].astype(np.int64) * _ALPHABET_SIZE + _FIRST_BYTE
        )
        rows = np.zeros(len(cursors), np.int64)
        lengths = np.zeros(len(cursors), np.int64)
        positions = np.full(len(cursors), self._end_samples[1, 0])
        while n := np.count_nonzero(cursors > starts[: len(cursors)]):
            cursors = cursors[:n] - 1
            rows = rows[:n]
            positions = positions[:n]
            lengths = lengths[:n].copy()
            symbols = alphabet_offsets[:n] + data[cursors]
            runs = self._run_ends.rank(rows)
            if len(misses := np.flatnonzero(self._heads[runs] != symbols)):
                side, run, lcp = self._nearest_run(
                    runs[misses], positions[misses], symbols[misses]
                )
                runs[misses], lengths[misses] = run, np.minimum(lengths[misses], lcp)
                rows[misses], positions[misses] = (
                    self._end_rows[side, run],
                    self._end_samples[side, run],
                )
            rows = rows + self._shifts[runs]
            positions = positions - 1
            lengths = np.minimum(lengths + 1, self._cap)
            yield cursors, lengths


def _plan_match_passes(
    groups: np.ndarray, ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield passes that compare each document once with every earlier document in its group.

    Each pass consists of the passages' partition ids and masks of which passages to index and to query.
    A group's first document is indexed first because it resolves most windows; the remaining documents
    are compared by repeatedly bisecting their rank range.
    """
    yield groups, ranks == 0, ranks > 0
    shifted_ranks = np.maximum(ranks - 1, 0)
    for bit in reversed(range(int(shifted_ranks.max()).bit_length())):
        is_later = shifted_ranks >> bit & 1 == 1
        yield groups << 32 | shifted_ranks >> (bit + 1), (
            ranks > 0
        ) & ~is_later, is_later


def _find_unique_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the starts of windows that have a unique hash and therefore no duplicate."""
    _, first_indices, counts = np.unique(
        hash_strings(sliding_uint64_windows(data), starts, width),
        return_index=True,
        return_counts=True,
    )
    return starts[first_indices[counts == 1]]


def match_earlier_documents(
    data: np.ndarray,
    offsets: np.ndarray,
    groups: np.ndarray,
    ranks: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return start masks for the windows that do and do not occur in a lower-ranked passage of their group.

    Passages are delimited by ``offsets``, sorted by group and rank, and at least ``width`` bytes long.
    Later passes skip matched windows, since the earlier occurrence gives the same matches. They also skip
    windows that are unique after the first pass, such as those straddling the edge of a shared line.
    """
    is_window = runs_to_mask(offsets[:-1], offsets[1:] - width + 1, len(data))
    is_pending = is_window.copy()
    is_matched = np.zeros_like(is_window)
    for pass_no, (part_ids, is_indexed, is_query) in enumerate(
        _plan_match_passes(groups, ranks)
    ):
        if pass_no == 1:
            is_pending &= np.repeat(ranks > 0, np.diff(offsets))
            is_pending[
                _find_unique_windows(data, np.flatnonzero(is_pending), width)
            ] = False
        starts, stops = mask_to_runs(is_pending)
        passage_ids = np.searchsorted(offsets, starts, "right") - 1
        part_ids = part_ids[passage_ids]
        to_index = is_indexed[passage_ids]
        to_query = is_query[passage_ids]
        common_parts = np.intersect1d(part_ids[to_index], part_ids[to_query])
        if not len(common_parts):
            continue
        in_common_part = np.isin(part_ids, common_parts)
        part_ids = np.searchsorted(common_parts, part_ids)
        to_index = to_index & in_common_part
        to_query = to_query & in_common_part
        index = RunLengthIndex(
            data,
            starts[to_index],
            stops[to_index] + width - 1,
            part_ids[to_index],
            width,
        )
        windows_per_lane = max(
            (stops - starts)[to_query].sum() // N_LANES, MIN_WINDOWS_PER_LANE
        )
        lanes, begins, ends = split_ranges(
            starts[to_query], stops[to_query], windows_per_lane
        )
        for positions, lengths in index.matching_statistics(
            data, begins, ends + width - 1, part_ids[to_query][lanes]
        ):
            is_matched[positions[lengths == width]] = True
        is_pending &= ~is_matched
    return is_matched, is_window & ~is_matched
