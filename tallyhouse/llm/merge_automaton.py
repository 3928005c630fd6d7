"""A deterministic automaton that accepts exactly the token sequences BPE can produce.

Transitions are labelled with tokens. With no merges, a single state accepts everything. Each merge
(u, v) adds a gadget (Berglund, Martens and van der Merwe, 2024): a transition `uv` parallel to every
path `u v`, and a new target state for the `u` transitions, copied from the old target without its
`v` transition. In the final automaton each word matches exactly one path, which is its encoding.

All transitions with the same label lead to the same state. A state has the transition `uv` if it
had `u` at the time of the merge, so removing `v` also removes every token later built by extending
`v`. The transition table's columns are ordered to make those tokens contiguous, and each row is
stored as its gaps: the column ranges that have no transition.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

_NONE = -1


@dataclass(frozen=True)
class MergeAutomaton:
    """The transition table, indexed by token id, plus lookup tables for finding a word's next token."""

    labels: list[str]
    columns: list[int]
    # Each token's target state, stored as the starts and ends of the column ranges with no transition.
    targets: list[array]
    # Word-final tokens, keyed by their text without the end-of-word suffix.
    closing: dict[str, int]
    # `longest` maps each prefix of a non-final token to the longest token it starts with.
    # `shorter` maps a token to the next shorter match.
    longest: dict[str, int]
    shorter: list[int]
    max_symbols: int

    def _longest_at(self, word: str, start: int) -> int:
        token, longest = _NONE, self.longest
        for end in range(start + 1, len(word)):
            if (candidate := longest.get(word[start:end])) is None:
                break
            token = candidate
        return token

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids, trying the longest match first and backtracking on dead ends.

        Only one path leads to each position, so none is visited twice and the running time is linear.
        """
        columns = self.columns
        targets = self.targets
        shorter = self.shorter
        path, pos, gaps = [], 0, ()
        while True:
            token = self.closing.get(word[pos : pos + self.max_symbols + 1], _NONE)
            if token != _NONE and not bisect_right(gaps, columns[token]) & 1:
                return [*path, token]
            token = self._longest_at(word, pos)
            while token == _NONE or bisect_right(gaps, columns[token]) & 1:
                if token == _NONE:
                    if not path:
                        raise ValueError(f"The vocabulary cannot spell {word!r}")
                    token = path.pop()
                    pos = pos - len(self.labels[token])
                    gaps = targets[path[-1]] if path else ()
                token = shorter[token]
            path.append(token)
            pos = pos + len(self.labels[token])
            gaps = targets[token]


def _copy_with_gap(gaps: array, start: int, end: int) -> array:
    """Return a copy of a state with the transitions in columns [start, end) removed."""
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    return gaps[:lo] + array("i", [start][lo & 1 :] + [end][hi & 1 :]) + gaps[hi:]


def _assign_column_ranges(
    vocab_size: int, merges: list[tuple[int, int, int]]
) -> tuple[list[int], list[int]]:
    """Return the start of each token's column range, and the token's own column.

    A range covers the tokens built by extending the token, in merge order, followed by the token itself.
    """
    widths = [1] * vocab_size
    merged_tokens = {token for _, _, token in merges}
    for left, _, token in reversed(merges):
        widths[left] += widths[token]
    range_starts = [
        0,
        *accumulate(
            0 if token in merged_tokens else widths[token]
            for token in range(vocab_size)
        ),
    ]
    columns = range_starts[:vocab_size]
    for left, _, token in merges:
        range_starts[token] = columns[token] = columns[left]
        columns[left] += widths[token]
    return range_starts, columns


def compile_merges(
    vocabulary: Mapping[str, int],
    merges: Sequence[Sequence[str]],
    end_of_word_suffix: str,
) -> MergeAutomaton:
    """Build the automaton for a vocabulary whose word-final tokens end in `end_of_word_suffix`.

    If the suffix is empty, any token may appear either inside or at the end of a word.
    """
    labels = sorted(vocabulary, key=vocabulary.get)
    merge_ids = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in merges
    ]
    range_starts, columns = _assign_column_ranges(len(labels), merge_ids)
    targets = [array("i")] * len(labels)
    pending = {token for _, _, token in merge_ids}
    unreachable = set()
    for left, right, token in merge_ids:
        if token not in pending or left in pending or right in pending:
            raise ValueError(
                f"{labels[token]!r} must be made by one merge, after its parts"
            )
        pending.remove(token)
        if {left, right} & unreachable or bisect_right(
            targets[left], columns[right]
        ) & 1:
            unreachable.add(token)
        else:
            targets[token] = targets[right]
            targets[left] = _copy_with_gap(
                targets[left], range_starts[right], columns[right] + 1
            )
        # Shrink the range so that later removals of `left` do not remove this token.
        range_starts[left] = columns[token] + 1

    reachable = {
        label: token for token, label in enumerate(labels) if token not in unreachable
    }
    final_tokens = {
        label.removesuffix(end_of_word_suffix): token
        for label, token in reachable.items()
        if label.endswith(end_of_word_suffix)
    }
    inner_tokens = {
        label: token
        for label, token in reachable.items()
        if not end_of_word_suffix or not label.endswith(end_of_word_suffix)
    }
    longest = {"": _NONE}
    for label in inner_tokens:
        for end in range(1, len(label) + 1):
            longest[label[:end]] = inner_tokens.get(
                label[:end], longest[label[: end - 1]]
            )
    shorter = [longest.get(label[:-1], _NONE) for label in labels]
    return MergeAutomaton(
        labels,
        columns,
        targets,
        final_tokens,
        longest,
        shorter,
        max(map(len, final_tokens)),
    )
