"""A subword segmentation lattice for a batch of words, with forward-backward inference."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from headsign.llm.piece_model import NORMAL, USER_DEFINED, PieceModel

# These sentinel bytes never occur in UTF-8, so no piece can span them.
WORD_END, TEXT_END = b"\xff", b"\xfe"
# Vocabularies have no end-of-text score, so assume it occurs once per thousand pieces.
END_PROBABILITY = 1e-3
# Zipf-Mandelbrot shift parameter, for vocabularies whose scores are ranks.
RANK_SHIFT = 2.7


@dataclass(frozen=True)
class Vocabulary:
    """A trie of the pieces, with each unit's natural log probability derived from their scores.

    The units are the 256 single bytes (a byte fallback that can encode any word), followed by the
    model's pieces and finally the end-of-text marker.
    """

    log_probabilities: np.ndarray
    # Sorted trie arc keys (``256 * node + byte``), their target nodes, and each node's unit.
    arcs: np.ndarray
    targets: np.ndarray
    units: np.ndarray
    prefix: bytes
    suffix: bytes

    @classmethod
    def of(cls, model: PieceModel) -> Vocabulary:
        """Build a vocabulary, treating unigram scores as log probabilities and others as ranks."""
        ids = np.flatnonzero(np.isin(model.kinds, (NORMAL, USER_DEFINED)))
        is_scored = model.kinds[ids] == NORMAL
        scores = np.where(is_scored, model.scores[ids], model.scores[ids].min())
        if not model.is_unigram:
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + 1 + RANK_SHIFT
            )
        scores = np.append(np.full(256, scores.min()), scores)
        scores += np.log1p(-END_PROBABILITY) - np.logaddexp.reduce(scores)

        arcs, terminal_nodes = {}, []
        for piece_id in ids:
            node = 0
            for byte in model.pieces[piece_id]:
                node = arcs.setdefault(256 * node + byte, len(arcs) + 1)
            terminal_nodes.append(node)
        units = np.full(len(arcs) + 1, -1, np.int32)
        units[terminal_nodes] = 256 + np.arange(len(ids))
        keys, targets = np.array(sorted(arcs.items()), np.int32).T.copy()
        affixes = (b"", model.space) if model.space_as_suffix else (model.space, b"")
        return cls(
            np.append(scores, np.log(END_PROBABILITY)), keys, targets, units, *affixes
        )


class Lattice:
    """A graph over a batch of words, with a node per byte boundary and an edge per matching unit.

    Every path passes through the positions that no edge spans. Words are split there into
    independent segments (``stretch``) whose probabilities multiply, so even text without spaces
    takes few steps. The empty word represents end-of-text and has that unit as its only edge.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]):
        affixed = [
            vocabulary.prefix + w + vocabulary.suffix if w else TEXT_END for w in words
        ]
        data = np.frombuffer(WORD_END.join([*affixed, b""]), np.uint8)
        start, end, unit = _edges(vocabulary, data)

        span_deltas = np.bincount(start + 1) - np.bincount(end)
        is_start = (span_deltas.cumsum() == 0) & (data != ord(WORD_END))
        segment_starts = np.flatnonzero(is_start)
        segment_ids = (is_start.cumsum(dtype=np.int32) - 1)[start]
        self.word_of = (data == ord(WORD_END)).cumsum()[segment_starts]

        # Sort edges by offset within their segment, so each step is vectorized across all segments.
        offsets = start - segment_starts[segment_ids]
        order = offsets.astype(np.min_scalar_type(offsets.max())).argsort(kind="stable")
        self.borders = np.append(0, np.bincount(offsets).cumsum())
        self.stretch = segment_ids[order]
        self.unit = unit[order]
        # Shift node ids by the segment index so that adjacent segments do not share a node.
        self.start, self.end = start[order] + self.stretch, end[order] + self.stretch
        self.first = segment_starts + np.arange(len(segment_starts))
        self.last = np.zeros(len(segment_starts), np.int32)
        np.maximum.at(self.last, self.stretch, self.end)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all its segmentations."""
        return np.bincount(self.word_of, self._forward(weights)[self.last])

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each unit's expected count, weighting segmentations by posterior probability."""
        log_alpha = self._forward(weights)
        log_beta = self._backward(weights)
        edge_scores = log_alpha[self.start] + weights[self.unit] + log_beta[self.end]
        posteriors = np.exp(edge_scores - log_alpha[self.last][self.stretch])
        frequencies = word_counts[self.word_of][self.stretch]
        return np.bincount(self.unit, posteriors * frequencies, len(weights))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths leading to each node."""
        log_alpha = np.full(self.last[-1] + 1, -np.inf)
        log_alpha[self.first] = 0
        for low, high in pairwise(self.borders):
            path_scores = log_alpha[self.start[low:high]] + weights[self.unit[low:high]]
            np.logaddexp.at(log_alpha, self.end[low:high], path_scores)
        return log_alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths leaving each node."""
        log_beta = np.full(self.last[-1] + 1, -np.inf)
        log_beta[self.last] = 0
        for high, low in pairwise(self.borders[::-1]):
            path_scores = log_beta[self.end[low:high]] + weights[self.unit[low:high]]
            np.logaddexp.at(log_beta, self.start[low:high], path_scores)
        return log_beta


def _edges(vocabulary: Vocabulary, data: np.ndarray) -> list[np.ndarray]:
    """Return the start, end and unit of every edge.

    The trie is traversed from all start positions at once, one byte per step.
    """
    starts = np.flatnonzero(data != ord(WORD_END)).astype(np.int32)
    byte_units = data[starts].astype(np.int32)
    byte_units[byte_units == ord(TEXT_END)] = len(vocabulary.log_probabilities) - 1
    edges = [(starts, starts + 1, byte_units)]
    nodes = np.zeros_like(starts)
    length = 0
    while len(starts):
        arc_keys = 256 * nodes + data[starts + length]
        length = length + 1
        arc_indices = vocabulary.arcs.searchsorted(arc_keys).clip(
            max=len(vocabulary.arcs) - 1
        )
        has_arc = vocabulary.arcs[arc_indices] == arc_keys
        starts = starts[has_arc]
        nodes = vocabulary.targets[arc_indices[has_arc]]
        units = vocabulary.units[nodes]
        is_terminal = units >= 0
        edges.append(
            (starts[is_terminal], starts[is_terminal] + length, units[is_terminal])
        )
    return [np.concatenate(column) for column in zip(*edges)]
