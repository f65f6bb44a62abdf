"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state with a transition for every byte, then applies each merge rule in order.
All transitions on a token lead to the same state, so a state is represented by its set of disallowed tokens.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np

from labelflow.llm.succinct import BitVector

N_BYTES = 256
START_STATE = 0
# Up to this many words, encoding one at a time is faster than the vectorised loop.
SMALL_BATCH_WORDS = 16


def _columns(merges: Sequence[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Return each token's column in the transition table, and the first column of its extensions.

    A token's right extensions are placed immediately before it, in merge order. At any point in the
    construction, a token and its pending extensions therefore occupy one contiguous interval.
    """
    widths = [1] * (N_BYTES + len(merges))
    for merged in reversed(range(N_BYTES, len(widths))):
        widths[merges[merged - N_BYTES][0]] += widths[merged]
    starts = [sum(widths[:byte]) for byte in range(N_BYTES)]
    next_free = starts.copy()
    for merged, (left, _) in enumerate(merges, N_BYTES):
        starts.append(next_free[left])
        next_free.append(next_free[left])
        next_free[left] += widths[merged]
    return [
        start + width - 1 for start, width in zip(starts, widths, strict=True)
    ], starts


def _exclude_column_range(state: array, low: int, high: int) -> array:
    """Return a copy of ``state`` that also excludes the columns in ``[low, high)``.

    A state is stored as the sorted bounds of its excluded intervals.
    """
    low_idx = bisect_left(state, low)
    high_idx = bisect_right(state, high)
    bounds = [
        bound for bound, idx in ((low, low_idx), (high, high_idx)) if idx % 2 == 0
    ]
    return state[:low_idx] + array("i", bounds) + state[high_idx:]


def _apply_merges(
    merges: Sequence[tuple[int, int]], columns: list[int], pending: list[int]
) -> list[array | None]:
    """Apply all merges and return each token's target state, or None if the token has no transition.

    Merging ``(left, right)`` adds a transition on the merged token for every path ``left right``, and
    redirects transitions on ``left`` to a copy of their target that disallows ``right``. The merged
    token is allowed wherever ``left`` is, which the intervals already encode.
    ``pending`` tracks the first column of each token's extensions that have not been merged yet.
    """
    targets: list[array | None] = [array("i")] * N_BYTES
    for merged, (left, right) in enumerate(merges, N_BYTES):
        left_target = targets[left]
        has_path = (
            left_target is not None
            and bisect_right(left_target, columns[right]) % 2 == 0
        )
        targets.append(targets[right] if has_path else None)
        if has_path:
            targets[left] = _exclude_column_range(
                left_target, pending[right], columns[right] + 1
            )
        pending[left] = columns[merged] + 1
    return targets


class TokenAutomaton:
    """The compiled DFA tables. Single-byte tokens are numbered first, followed by one token per merge."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        ids = {bytes([byte]): byte for byte in range(N_BYTES)}
        pairs = []
        for left, right in merges:
            if left not in ids or right not in ids or left + right in ids:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} does not join two known tokens into a new one"
                )
            pairs.append((ids[left], ids[right]))
            ids[left + right] = len(ids)
        self.labels = list(ids)
        self._lengths = np.array(list(map(len, self.labels)))
        columns, extension_starts = _columns(pairs)
        targets = _apply_merges(pairs, columns, extension_starts)

        # Store the transition table in row-major order. Token t leads to state t + 1.
        self._columns = np.array(columns)
        self._row_width = len(columns) + 1
        self._is_usable = np.array([state is not None for state in targets])
        rows = np.repeat(
            np.arange(1, len(targets) + 1), [len(state or ()) for state in targets]
        )
        self._bounds = rows * self._row_width + np.frombuffer(
            b"".join(filter(None, targets)), np.intc
        )

        # Build a trie of token labels in breadth-first order, and link each label to its longest proper prefix token.
        usable = {
            label: token for label, token in ids.items() if self._is_usable[token]
        }
        prefixes = sorted(
            {label[:n] for label in usable for n in range(len(label) + 1)},
            key=lambda prefix: (len(prefix), prefix),
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        longest_match = {b"": -1}
        edges = np.zeros(len(prefixes) * N_BYTES, bool)
        for prefix in prefixes[1:]:
            edges[node_ids[prefix[:-1]] * N_BYTES + prefix[-1]] = True
            longest_match[prefix] = usable.get(prefix, longest_match[prefix[:-1]])
        self._edges = BitVector(edges)
        self._longest_in = np.array(list(longest_match.values()))
        self._shorter = np.array(
            [longest_match.get(label[:-1], -1) for label in self.labels]
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        cells = states * self._row_width + self._columns[tokens]
        return self._is_usable[tokens] & (
            self._bounds.searchsorted(cells, "right") % 2 == 0
        )

    def _longest_labels(
        self, data: np.ndarray, pos: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that matches at each position without extending past its stop offset."""
        nodes = np.zeros(len(pos), np.int64)
        active = np.flatnonzero(pos < stops)
        pos = pos[active]
        while len(active):
            edges = nodes[active] * N_BYTES + data[pos]
            has_edge = self._edges.get(edges)
            active, pos = active[has_edge], pos[has_edge] + 1
            nodes[active] = self._edges.rank(edges[has_edge]) + 1
            has_more = pos < stops[active]
            active, pos = active[has_more], pos[has_more]
        return self._longest_in[nodes]

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``, returning the tokens and each word's token offsets.

        A vectorised search finds each word's unique accepting path, trying longer tokens first. Only
        one path leads to any prefix, so backtracking never explores a position twice.
        """
        # The token ending at each position on a current path, or -1 elsewhere.
        end_tokens = np.full(len(data) + 1, -1)
        starts = offsets[:-1]
        stops = offsets[1:]
        pos = offsets[:-1].copy()
        tokens = self._longest_labels(data, pos, stops)
        while np.count_nonzero(is_active := pos < stops) > SMALL_BATCH_WORDS:
            starts = starts[is_active]
            stops = stops[is_active]
            pos = pos[is_active]
            tokens = tokens[is_active]
            while len(backtracking := np.flatnonzero(tokens < 0)):
                popped_tokens, end_tokens[pos[backtracking]] = (
                    end_tokens[pos[backtracking]],
                    -1,
                )
                pos[backtracking] -= self._lengths[popped_tokens]
                tokens[backtracking] = self._shorter[popped_tokens]
            advancing = np.flatnonzero(
                self.has_arc(
                    np.where(pos == starts, START_STATE, end_tokens[pos] + 1), tokens
                )
            )
            pos[advancing] += self._lengths[tokens[advancing]]
            end_tokens[pos[advancing]], tokens = (
                tokens[advancing],
                self._shorter[tokens],
            )
            tokens[advancing] = self._longest_labels(
                data, pos[advancing], stops[advancing]
            )
        for start, stop in zip(starts[is_active], stops[is_active], strict=True):
            end_tokens[start + 1 : stop + 1] = self._walk_alone(data[start:stop])
        ends = np.flatnonzero(end_tokens >= 0)
        return end_tokens[ends], ends.searchsorted(offsets, "right")

    def _walk_alone(self, word: np.ndarray) -> list[int]:
        longest = self._longest_labels(
            word, np.arange(len(word) + 1), np.full(len(word) + 1, len(word))
        ).tolist()
        bounds, columns, lengths, shorter = map(
            memoryview, (self._bounds, self._columns, self._lengths, self._shorter)
        )
        end_tokens = [-1] * (len(word) + 1)
        pos = 0
        token = longest[0]
        while pos < len(word):
            if token < 0:
                token, end_tokens[pos] = end_tokens[pos], -1
                pos, token = pos - lengths[token], shorter[token]
            elif (
                bisect_right(
                    bounds, (end_tokens[pos] + 1) * self._row_width + columns[token]
                )
                % 2
            ):
                token = shorter[token]
            else:
                pos += lengths[token]
                end_tokens[pos], token = token, longest[pos]
        return end_tokens[1:]
