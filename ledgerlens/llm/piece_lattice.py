"""SentencePiece segmentation lattice with forward Viterbi scoring and backward A* search for N-best paths.

Text is split at boundaries that no piece can span, which yields roughly one chunk per word. A text's lattice
is the concatenation of its word lattices, so the forward pass runs once per distinct word in a batch.
"""

from bisect import insort
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.arrays import (
    Chunks,
    split_into_chunks,
    flatten_bytes,
    sizes_to_offsets,
)
from ledgerlens.llm.piece_merges import NO_PIECE, BpeMerges

WORD_BOUNDARY_MARKER = "▁"

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10
_CHARACTER_BITS = 21
_NO_CHARACTER = (1 << _CHARACTER_BITS) - 1


class PieceModel:
    """A SentencePiece vocabulary with a log probability for each piece.

    Unigram models provide these directly. BPE models only have a merge order, which follows
    frequency, so a piece's probability is approximated as inversely proportional to its id.
    ``merges`` is None for a unigram model.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(ids)
        is_byte = processor.is_byte(ids)
        special_predicates = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_special = np.any(
            [predicate(ids) for predicate in special_predicates], axis=0
        )
        self.ids = {pieces[id_]: id_ for id_ in np.flatnonzero(~is_special).tolist()}
        self.unknown_id = processor.unk_id()
        raw_scores = np.array(processor.get_score(ids))
        self.merges = (
            None
            if self._is_unigram()
            else BpeMerges(self.ids, raw_scores, self.unknown_id)
        )
        self.scores = self._log_probabilities(raw_scores, ~is_special)
        self._byte_ids = np.array(
            [
                processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in range(256)
                if any(is_byte)
            ]
        )
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else b""
        )

        surfaces = [
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode() for piece in pieces
        ]
        for id_ in np.flatnonzero(is_special).tolist():
            surfaces[id_] = (
                bytes([int(pieces[id_][1:-1], 16)])
                if is_byte[id_]
                else processor.decode([id_]).encode()
            )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._index_cuts()
        self._index_endings(len(ids))
        self._index_reversed_pieces()

    def words(self, texts: pa.Array) -> Chunks:
        """Apply the model's normalization and split the texts at boundaries that no piece can span."""
        data, offsets = flatten_bytes(
            pa.array(
                map(self._processor.normalize, texts.to_pylist()), pa.large_string()
            )
        )
        return split_into_chunks(
            data,
            offsets,
            self._is_cut.take(np.roll(data, 1).astype(np.uint16) << 8 | data),
        )

    def longest_pieces(self, code_points: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each position, using a vectorized backward trie traversal."""
        longest_ids = np.full(len(code_points), self.unknown_id, np.int32)
        ends = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        for depth in count():
            states = (
                self._transitions.get_indexer(
                    states << _CHARACTER_BITS | code_points[ends - depth]
                )
                + 1
            )
            active_indices = np.flatnonzero(states)
            if not len(active_indices):
                return longest_ids
            ends = ends[active_indices]
            states = states[active_indices]
            longest_ids[ends] = self._longest_so_far[states]

    def spell(
        self, piece_ids: np.ndarray, last_code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece offsets, using byte fallback for unknown characters if the model has it."""
        unknown_indices = np.flatnonzero(piece_ids == self.unknown_id)
        if not len(unknown_indices) or not len(self._byte_ids):
            return piece_ids, np.arange(len(piece_ids) + 1)
        token_counts = np.ones(len(piece_ids), np.int64)
        token_counts[unknown_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], last_code_points[unknown_indices], "right"
        )
        utf8 = (
            last_code_points[unknown_indices]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(piece_ids, token_counts)
        ids[ids == self.unknown_id] = self._byte_ids[np.frombuffer(utf8, np.uint8)]
        return ids, sizes_to_offsets(token_counts)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list to text. Null or out-of-vocabulary ids decode as unknown, and a null list as empty."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self.unknown_id,
        )
        data, offsets = flatten_bytes(self._surfaces.take(valid_ids))
        texts = np.split(
            data, offsets[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())[:-1]]
        )
        return [
            text.tobytes().removeprefix(self._added_prefix).decode(errors="replace")
            for text in texts
        ]

    def _log_probabilities(
        self, scores: np.ndarray, is_regular: np.ndarray
    ) -> np.ndarray:
        """Return log probabilities as float64 rounded to float32 precision, so that path sums are exact."""
        if self.merges:
            weights = 1 / np.arange(1, len(is_regular) + 1)
            scores = np.log(weights / weights[is_regular].sum())
        scores[self.unknown_id] = scores[is_regular].min() - _UNKNOWN_PENALTY
        return scores.astype(np.float32).astype(np.float64)

    def _is_unigram(self) -> bool:
        try:
            return bool(self._processor.nbest_encode_as_ids("a", 2))
        except RuntimeError:
            return False

    def _index_cuts(self) -> None:
        """Mark a byte pair as a split point if its second byte starts a character and no piece contains the pair."""
        self._is_cut = np.tile(np.arange(256) >> 6 != 0b10, (256, 1))
        for prev_byte, next_byte in {
            pair for piece in self.ids for pair in pairwise(piece.encode())
        }:
            self._is_cut[prev_byte, next_byte] = False

    def _index_endings(self, vocab_size: int) -> None:
        """Index the id, length and score of each piece's suffix pieces, which form a node's incoming edges."""
        edges = {
            piece: (id_, len(piece), self.scores[id_].item())
            for piece, id_ in self.ids.items()
        }
        unknown_edges = [(self.unknown_id, 1, self.scores[self.unknown_id].item())]
        self.endings = [unknown_edges] * vocab_size
        for piece, id_ in self.ids.items():
            suffix_edges = [
                edges[piece[start:]]
                for start in range(len(piece))
                if piece[start:] in edges
            ]
            self.endings[id_] = (
                suffix_edges if piece[-1] in edges else suffix_edges + unknown_edges
            )
        max_edges = max(map(len, self.endings))
        edge_table = np.array(
            [
                piece_edges + [(0, 1, -np.inf)] * (max_edges - len(piece_edges))
                for piece_edges in self.endings
            ]
        )
        self.ending_ids, self.ending_lengths = edge_table[..., 0].astype(
            np.int32
        ), edge_table[..., 1].astype(np.int16)
        self.ending_scores = edge_table[..., 2].astype(np.float32)

    def _index_reversed_pieces(self) -> None:
        """Build a trie of reversed pieces. A state id is its incoming transition's hash index position plus one."""
        states, longest_ids = {}, [self.unknown_id]
        for piece in sorted(self.ids, key=len):
            state = 0
            for character in reversed(piece):
                transition = state << _CHARACTER_BITS | ord(character)
                if transition not in states:
                    states[transition] = len(longest_ids)
                    longest_ids.append(longest_ids[state])
                state = states[transition]
            longest_ids[state] = self.ids[piece]
        self._transitions, self._longest_so_far = pd.Index(list(states)), np.array(
            longest_ids
        )


class Lattice:
    """Viterbi-scored lattices for a batch of words. Each node is the start of a word or the end of a character."""

    def __init__(self, model: PieceModel, words: pa.LargeBinaryArray):
        self._model = model
        word_lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy()
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._characters = np.insert(
            code_points, sizes_to_offsets(word_lengths)[:-1], _NO_CHARACTER
        )
        self._starts = sizes_to_offsets(word_lengths + 1)[:-1]
        self._ends = self._starts + word_lengths
        self._longest = model.longest_pieces(self._characters)

        # Track each node's best path score, that path's last edge, and its margin over the second-best path.
        self._forward = np.zeros(len(self._characters))
        self._last_edge = np.zeros(len(self._characters), np.int64)
        margins = np.full(len(self._characters), np.inf)
        nodes, ends = self._starts + 1, self._ends
        while len(nodes):
            longest_ids = self._longest[nodes]
            rows = np.arange(len(nodes))
            prev_nodes = nodes[:, None] - model.ending_lengths.take(longest_ids, axis=0)
            path_scores = self._forward.take(prev_nodes) + model.ending_scores.take(
                longest_ids, axis=0
            )
            self._last_edge[nodes] = best_edges = path_scores.argmax(axis=1)
            self._forward[nodes] = best_scores = path_scores[rows, best_edges]
            path_scores[rows, best_edges] = -np.inf
            margins[nodes] = np.minimum(
                best_scores - path_scores[rows, path_scores.argmax(axis=1)],
                margins[prev_nodes[rows, best_edges]],
            )
            is_active = nodes < ends
            nodes = nodes[is_active] + 1
            ends = ends[is_active]
        self.scores, self.leads = self._forward[self._ends], margins[self._ends]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of each word's Viterbi path, and the per-word offsets."""
        is_on_path = np.zeros(len(self._characters), bool)
        nodes = self._ends
        while len(nodes):
            is_on_path[nodes] = True
            nodes = (
                nodes
                - self._model.ending_lengths[
                    self._longest[nodes], self._last_edge[nodes]
                ]
            )
            nodes = nodes[self._characters[nodes] != _NO_CHARACTER]
        nodes = np.flatnonzero(is_on_path)
        return self._spelled(
            nodes, self._model.ending_ids[self._longest[nodes], self._last_edge[nodes]]
        )

    def merged_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's greedy BPE segmentation, in the same format as ``best_paths``."""
        piece_ids = self._model.merges.apply(self._characters, self._starts)
        nodes = np.flatnonzero(
            (piece_ids != NO_PIECE) & (self._characters != _NO_CHARACTER)
        )
        return self._spelled(nodes, piece_ids[nodes].astype(np.int32))

    def paths(
        self, word_indices: Sequence[int], num_paths: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the top paths through a word sequence, best first, as (score gap to the best path, ids per word).

        A hypothesis is a partial path from a node to the end. That node's forward score is an exact
        A* heuristic, so hypotheses complete in score order, every one can be completed, and the
        agenda can be pruned to the number of paths still needed. Ties go to the hypothesis closest
        to the start, which keeps them from widening the search.
        """
        starts = self._starts[word_indices].tolist()
        ends = self._ends[word_indices].tolist()
        tie_breaker = count()
        agenda = [(0.0, len(word_indices) - 1, ends[-1], next(tie_breaker), None)]
        while agenda:
            score_gap, word_pos, node, _, suffix = agenda.pop(0)
            if node == starts[word_pos]:
                if not word_pos:
                    yield score_gap, self._ids_per_word(suffix, len(word_indices))
                    num_paths -= 1
                    continue
                word_pos, node = word_pos - 1, ends[word_pos - 1]
            best_score = self._forward.item(node)
            for piece_id, length, score in self._model.endings[
                self._longest.item(node)
            ]:
                edge_cost = best_score - (self._forward.item(node - length) + score)
                insort(
                    agenda,
                    (
                        score_gap + edge_cost,
                        word_pos,
                        node - length,
                        next(tie_breaker),
                        (word_pos, piece_id, node, suffix),
                    ),
                )
            del agenda[num_paths:]

    def _spelled(
        self, nodes: np.ndarray, piece_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self._model.spell(piece_ids, self._characters[nodes])
        return (
            ids,
            offsets[
                np.searchsorted(nodes, np.append(self._starts, len(self._characters)))
            ],
        )

    def _ids_per_word(self, suffix: tuple | None, num_words: int) -> list[list[int]]:
        ids = [[] for _ in range(num_words)]
        while suffix:
            word_pos, piece_id, node, suffix = suffix
            if piece_id == self._model.unknown_id:
                ids[word_pos] += self._model.spell(
                    np.array([piece_id]), self._characters[[node]]
                )[0].tolist()
            else:
                ids[word_pos].append(piece_id)
        return ids
