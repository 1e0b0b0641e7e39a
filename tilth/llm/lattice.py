"""Subword segmentation lattices and forward-backward inference over them."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from tilth.llm.arrays import lengths_to_offsets, row_sums, to_bytes
from tilth.llm.bit_vector import BitVector

_SPACE = ord(" ")


def read_pieces(path: str | Path) -> dict[bytes, float]:
    """Load piece probabilities from a SentencePiece model, skipping pieces that span words.

    A leading space marks the start of a word. Unigram scores are log probabilities. BPE scores are
    integer ranks, converted to probabilities using Zipf's law. Missing single bytes are added with
    the minimum probability so that any text can be segmented. User-defined symbols in a unigram
    model also get the minimum probability, because their score of 0 is only a placeholder.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    else:
        weights = np.exp(np.where(scores < 0, scores, scores.min()))
    pieces = Counter({bytes([byte]): weights.min() for byte in range(256)})
    for i, weight in zip(ids, weights):
        piece = model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        if b" " not in piece[1:]:
            pieces[piece] = weight
    total = pieces.total()
    return {piece: weight / total for piece, weight in pieces.items()}


class PieceTrie:
    """A byte trie with one bit per possible edge; nodes are numbered by incoming edge rank."""

    def __init__(self, pieces: list[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: i
            for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.zeros(len(nodes) * 256, bool)
        edges[[nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]] = (
            True
        )
        self._edges = BitVector(edges)
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and piece id of every match in ``data``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches_by_length = []
        data = np.append(data, np.uint8(_SPACE))
        while len(starts):
            edges = nodes << 8 | data[len(matches_by_length) :][starts]
            active = np.flatnonzero(self._edges.at(edges))
            starts = starts[active]
            nodes = self._edges.rank(edges[active]) + 1
            piece_ids = self._piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append(
                (
                    starts[terminal],
                    starts[terminal] + len(matches_by_length) + 1,
                    piece_ids[terminal],
                )
            )
        return tuple(map(np.concatenate, zip(*matches_by_length)))


class Lattice:
    """The segmentation lattice of one or more words, each prefixed with a space.

    Positions that no piece spans are cut points: every path passes through them, so the spans
    between them are independent. The recursions are vectorized across spans, one depth at a time.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, word_offsets = to_bytes(words)
        data = np.insert(data, word_offsets[:-1], _SPACE)
        starts, ends, piece_ids = trie.matches(data)
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        positions = np.arange(len(max_ends))
        is_cut = np.maximum.accumulate(max_ends) == positions
        self._cuts = np.flatnonzero(is_cut)
        self._word_cuts = np.searchsorted(
            self._cuts, word_offsets + np.arange(len(word_offsets))
        )

        depths = ends - np.maximum.accumulate(positions * is_cut)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._levels = [
            slice(*level) for level in pairwise(lengths_to_offsets(np.bincount(depths)))
        ]
        # Edges that start a span use position 0, the initial state, as their source.
        self._sources = (starts * ~is_cut[starts])[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over its segmentations."""
        forward = self._forward(log_probabilities[self._pieces])
        return row_sums(forward[self._cuts[1:]], self._word_cuts)

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        weights = log_probabilities[self._pieces]
        forward = self._forward(weights)
        backward = np.full(len(forward), -np.inf)
        log_counts = np.log(np.repeat(word_counts, np.diff(self._word_cuts)))
        backward[self._cuts[1:]] = log_counts - forward[self._cuts[1:]]
        for edges in reversed(self._levels):
            outgoing_scores = weights[edges] + backward[self._ends[edges]]
            np.logaddexp.at(backward, self._sources[edges], outgoing_scores)
        edge_counts = np.exp(forward[self._sources] + weights + backward[self._ends])
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log probability of reaching each position from the start of its span."""
        forward = np.full(self._cuts[-1] + 1, -np.inf)
        forward[0] = 0
        for edges in self._levels:
            incoming_scores = forward[self._sources[edges]] + weights[edges]
            np.logaddexp.at(forward, self._ends[edges], incoming_scores)
        return forward
