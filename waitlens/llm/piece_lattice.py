"""Vectorised segmentation lattices for summing over all subword segmentations of a batch of words."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waitlens.llm import tokens


@dataclass(frozen=True)
class Lattice:
    """Segmentation graphs for a batch of words, with a node per byte boundary and an edge per matching piece.

    Each entry in `steps` is a (piece length, end nodes, piece ids) tuple of equal-length edges, at most one per
    word. Steps are in topological order: an edge follows all edges leading to its start node.
    """

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    steps: list[tuple[int, np.ndarray, np.ndarray]]

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each node's forward log-probability, summed over all paths, for each column of piece `log_probs`."""
        log_alpha = np.full(
            (self.last_nodes.max(initial=0) + 1, *log_probs.shape[1:]), -np.inf
        )
        log_alpha[self.first_nodes] = 0
        for length, ends, piece_ids in self.steps:
            incoming = log_alpha.take(ends - length, axis=0) + log_probs.take(
                piece_ids, axis=0
            )
            log_alpha[ends] = (
                incoming
                if length == 1
                else np.logaddexp(log_alpha.take(ends, axis=0), incoming)
            )
        return log_alpha

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word, marginalised over all its segmentations."""
        return self.forward(log_probs)[self.last_nodes]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count, weighted by `word_counts`, with the forward-backward algorithm."""
        log_alpha = self.forward(log_probs)
        counts = np.zeros(len(log_probs))
        log_beta = np.full(len(log_alpha), -np.inf)
        log_beta[self.last_nodes] = np.log(word_counts) - log_alpha[self.last_nodes]
        for length, ends, piece_ids in reversed(self.steps):
            starts = ends - length
            outgoing = log_probs[piece_ids] + log_beta[ends]
            np.add.at(counts, piece_ids, np.exp(log_alpha[starts] + outgoing))
            log_beta[starts] = np.logaddexp(log_beta[starts], outgoing)
        return counts


@dataclass(frozen=True)
class PieceTrie:
    """A trie of the reversed `pieces` of a vocabulary.

    `moves[n]` is the transition into node n + 1, encoded as `parent << 8 | byte`. `spelled[n]` is that node's
    piece id, or -1 if the node is not terminal.
    """

    pieces: list[bytes]
    moves: pa.Array
    spelled: np.ndarray

    @classmethod
    def of(cls, entries: Iterable[bytes]) -> PieceTrie:
        """Build a trie from the non-empty `entries`, adding all single bytes so that any word can be segmented."""
        pieces = sorted(
            {*filter(None, entries), *(bytes([byte]) for byte in range(256))}
        )
        suffixes = sorted(
            {piece[start:] for piece in pieces for start in range(len(piece))}
        )
        node_ids, piece_ids = (
            {key: index for index, key in enumerate(keys)}
            for keys in ([b"", *suffixes], pieces)
        )
        transitions = pa.array(
            [node_ids[suffix[1:]] << 8 | suffix[0] for suffix in suffixes], pa.int64()
        )
        return cls(
            pieces,
            transitions,
            np.array([piece_ids.get(suffix, -1) for suffix in suffixes]),
        )

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the segmentation lattice for `words`, prefixing each word with a space."""
        prefixed = pc.binary_join_element_wise(b"", words, b" ")
        sizes = pc.binary_length(prefixed).to_numpy()
        offsets = tokens.sizes_to_offsets(sizes)
        positions = tokens.segment_positions(sizes)
        word_ids = tokens.segment_ids(sizes)
        data = np.frombuffer(prefixed.buffers()[2], np.uint8, offsets[-1])

        # Scan backwards from all bytes at once. An end index stays active while its bytes match a piece suffix.
        active_ends = np.argsort(positions, kind="stable")
        nodes = np.zeros(len(data), np.int64)
        steps = {}
        length = 1
        while len(active_ends):
            transition_ids = (
                pc.index_in(
                    nodes << 8 | data[active_ends - length + 1], value_set=self.moves
                )
                .fill_null(-1)
                .to_numpy()
            )
            active_ends = active_ends[transition_ids >= 0]
            transition_ids = transition_ids[transition_ids >= 0].astype(np.int64)
            terminal_indices = np.flatnonzero(self.spelled[transition_ids] >= 0)
            match_ends = active_ends[terminal_indices]
            piece_ids = self.spelled[transition_ids[terminal_indices]]
            run_offsets = tokens.sizes_to_offsets(
                tokens.run_lengths(positions[match_ends])
            )
            end_nodes = match_ends + word_ids[match_ends] + 1
            for position, start, stop in zip(
                positions[match_ends[run_offsets[:-1]]].tolist(),
                run_offsets,
                run_offsets[1:],
            ):
                steps[position, length] = (
                    length,
                    end_nodes[start:stop],
                    piece_ids[start:stop],
                )
            can_extend = positions[active_ends] >= length
            active_ends = active_ends[can_extend]
            nodes = transition_ids[can_extend] + 1
            length = length + 1
        word_indices = np.arange(len(words))
        return Lattice(
            offsets[:-1] + word_indices,
            offsets[1:] + word_indices,
            [steps[key] for key in sorted(steps)],
        )
