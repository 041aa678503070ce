"""Chunked text segmentation using transfer matrices over the (max, +) semiring.

A segmentation is a path through the lattice of pieces that match the text. BPE does not maximise
a score, but its output is the only path on which every adjacent pair, encoded in isolation,
yields the same two pieces. Scoring a transition as -1 for such pairs and negative infinity
otherwise makes the best path exactly the BPE encoding. The state at a chunk boundary is the piece
that covers the first character after it.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from daytally.llm.vocabulary import Vocabulary

PAIR_CACHE_SIZE = 1 << 16
Span = tuple[int, int]


class ChunkBoundary(NamedTuple):
    """The part of a chunk whose segmentation depends on the boundary states.

    The chunk is `text[start:end]`, with enough surrounding context for pieces that cross its edges.
    All paths agree between the first and last safe split points, so that interior is replaced by
    a non-merging placeholder character at index `gap` (-1 if nothing was replaced).
    """

    text: str
    start: int
    end: int
    gap: int


class Lattice:
    """Computes per-chunk transfer matrices and best paths for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._stay_apart = lru_cache(PAIR_CACHE_SIZE)(self._encode_apart)

    def chunks(
        self, normalised: str, chunk_chars: int
    ) -> Iterator[tuple[ChunkBoundary, str]]:
        """Split text every `chunk_chars` characters, yielding (boundary, interior) pairs."""
        context_chars = self.vocabulary.longest
        for start in range(0, len(normalised), chunk_chars):
            prefix = normalised[max(start - context_chars, 0) : start]
            chunk = normalised[start : start + chunk_chars]
            suffix = normalised[
                start + chunk_chars : start + chunk_chars + context_chars
            ]
            data, interior, gap = chunk.encode(), "", -1
            splits = np.flatnonzero(
                self.vocabulary.safe_cuts(np.frombuffer(data, np.uint8))
            )[1:-1]
            if len(splits) > 1:
                head = data[: splits[0]].decode()
                interior = data[splits[0] : splits[-1]].decode()
                chunk = (
                    head + self.vocabulary.foreign_char + data[splits[-1] :].decode()
                )
                gap = len(prefix) + len(head)
            yield ChunkBoundary(
                prefix + chunk + suffix, len(prefix), len(prefix) + len(chunk), gap
            ), interior

    def transfer_matrix(self, chunk: ChunkBoundary) -> list[list[float]]:
        """Return the best score from each entry state of the chunk to each exit state.

        The interior is not scored because it would add the same constant to every element.
        """
        exit_states = self._states(chunk.text, chunk.end)
        entry_paths = (
            self._forward(chunk, entry)
            for entry in self._states(chunk.text, chunk.start)
        )
        return [
            [paths.get(state, (-np.inf,))[0] for state in exit_states]
            for paths in entry_paths
        ]

    def backtrace(
        self, chunk: ChunkBoundary, entry: int, exit: int
    ) -> tuple[list[int], list[int]]:
        """Return the token ids before and after the interior, from `entry` to `exit` (exclusive)."""
        paths = self._forward(chunk, self._states(chunk.text, chunk.start)[entry])
        span = self._states(chunk.text, chunk.end)[exit]
        spans = []
        while span := paths[span][1]:
            spans.append(span)
        head, tail = [], []
        for start, end in reversed(spans):
            if start != chunk.gap:
                (head if start < chunk.gap else tail).extend(
                    self._ids(chunk.text[start:end])
                )
        return head, tail

    def _forward(
        self, chunk: ChunkBoundary, entry: Span
    ) -> dict[Span, tuple[float, Span | None]]:
        """Return the best score and predecessor of each piece reachable from `entry`."""
        text, paths = chunk.text, {entry: (0.0, None)}
        spans_by_end = defaultdict(list, {entry[1]: [entry]})
        for start in range(entry[1], chunk.end + 1):
            predecessors = spans_by_end.pop(start, ())
            for end in self._piece_ends(text, start) if predecessors else ():
                candidates = [
                    (paths[previous][0] - 1, previous)
                    for previous in predecessors
                    if self._stay_apart(text[previous[0] : start], text[start:end])
                ]
                if candidates:
                    paths[start, end] = max(candidates)
                    spans_by_end[end].append((start, end))
        return paths

    def _states(self, text: str, position: int) -> list[Span]:
        """Return the piece spans covering `position`, or one empty span at the end of the text."""
        if position == len(text):
            return [(position, position)]
        starts = range(max(position - self.vocabulary.longest + 1, 0), position + 1)
        return [
            (i, end)
            for i in starts
            for end in self._piece_ends(text, i)
            if end > position
        ]

    def _piece_ends(self, text: str, start: int) -> list[int]:
        """Return the end offsets of the pieces that begin at `start`.

        A single character always counts as a piece because of byte fallback.
        """
        ends = range(start + 2, min(start + self.vocabulary.longest, len(text)) + 1)
        multi_char_ends = [
            end for end in ends if text[start:end] in self.vocabulary.whole_tokens
        ]
        return [min(start + 1, len(text)), *multi_char_ends]

    def _encode_apart(self, left: str, right: str) -> bool:
        return self._ids(left + right) == self._ids(left) + self._ids(right)

    def _ids(self, text: str) -> list[int]:
        token_id = self.vocabulary.whole_tokens.get(text)
        return self.vocabulary.merge([text])[0] if token_id is None else [token_id]


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two adjacent transfer matrices. The product is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state before each chunk and after the last one.

    Adjacent matrices are multiplied pairwise until one remains. As the recursion unwinds, each
    pair's entry and exit states determine the state between its two matrices.
    """
    if len(matrices) == 1:
        return list(map(int, np.unravel_index(matrices[0].argmax(), matrices[0].shape)))
    pairs = list(zip(matrices[::2], matrices[1::2], strict=False))
    outer_states = find_boundary_states(
        [*(product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry, exit in zip(
        pairs, outer_states, outer_states[1:], strict=False
    ):
        states += [entry, int((left[entry] + right[:, exit]).argmax())]
    return states + outer_states[len(pairs) :]
