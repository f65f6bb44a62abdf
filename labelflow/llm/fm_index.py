"""An FM-index over the words of one training shard."""

import numpy as np

from labelflow.llm.succinct import BitVector, WaveletTree, suffix_array

SUFFIX_SAMPLE_INTERVAL = 16


class FMIndex:
    """Stores the Burrows-Wheeler transform of positive symbols in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.min_scalar_type(symbols.max(initial=0)))
        suffixes = suffix_array(text)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._n_rows = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range of each phrase delimited by ``offsets``, using backward search.

        Negative symbols are out of vocabulary. A phrase with no matches gets an empty range.
        """
        cumulative_oov = np.concatenate([[0], np.cumsum(symbols < 0)])[offsets]
        in_vocabulary = np.diff(cumulative_oov) == 0
        lengths = np.diff(offsets)
        bounds = np.outer([0, self._n_rows], in_vocabulary)
        active_phrases = np.flatnonzero(in_vocabulary)
        n_read = 0
        while len(active_phrases):
            n_read += 1
            next_symbols = symbols[offsets[active_phrases + 1] - n_read]
            low, high = bounds[:, active_phrases] = self._transform.sorted_rank(
                bounds[:, active_phrases], next_symbols
            )
            active_phrases = active_phrases[
                (low < high) & (lengths[active_phrases] > n_read)
            ]
        return bounds[0], bounds[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            n_steps += 1
        return positions
