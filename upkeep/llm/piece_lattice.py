"""Segmentation lattices and n-best path search for SentencePiece models."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from sentencepiece import SentencePieceProcessor

from upkeep.functions.arrays import vector
from upkeep.llm.documents import get_bytes_and_offsets
from upkeep.llm.words import WordCache, split_words, find_split_offsets

SPACE = "▁"
# An out-of-vocabulary character gets the lowest piece score minus this penalty, as in SentencePiece itself.
UNKNOWN_PENALTY = 10.0
# Prune the A* agenda once its size exceeds the number of paths still needed by more than this.
AGENDA_SLACK = 256

# An edge is (length, ids, score). A lattice lists the edges that end at each position.
Edge = tuple[int, tuple[int, ...], float]
Lattice = list[tuple[Edge, ...]]
_BEST_PATH_TYPE = pa.struct(
    [("ids", pa.list_(pa.int32())), ("score", pa.float64()), ("margin", pa.float64())]
)


def forward_scores(lattice: Lattice) -> list[float]:
    """Run the Viterbi forward pass and return the best path score up to each position."""
    scores = [0.0]
    for edges in lattice[1:]:
        best = -math.inf
        for length, _, score in edges:
            if (score := score + scores[-length]) > best:
                best = score
        scores.append(best)
    return scores


def best_paths(lattice: Lattice, num_paths: int) -> Iterator[tuple[float, list[Edge]]]:
    """Yield the top `num_paths` paths, best first, as (score loss relative to the best path, edges).

    A* search extends paths backwards from the end. The forward score is an exact heuristic, so paths are completed
    in order. On ties the longest partial path is expanded first, which limits branching. Every path on the agenda
    can be completed without further loss, so the agenda can safely be pruned to its top `num_paths` entries.
    """
    forward = forward_scores(lattice)
    counter = count()
    agenda = [(0.0, len(lattice) - 1, next(counter), None)]
    while agenda and num_paths:
        if len(agenda) > num_paths + AGENDA_SLACK:
            agenda = heapq.nsmallest(num_paths, agenda)
        loss, position, _, tail = heapq.heappop(agenda)
        for edge in lattice[position]:
            length, _, score = edge
            start = position - length
            edge_loss = forward[position] - (score + forward[start])
            heapq.heappush(
                agenda, (loss + edge_loss, start, next(counter), (edge, tail))
            )
        if position == 0:
            path = []
            while tail:
                edge, tail = tail
                path.append(edge)
            num_paths -= 1
            yield loss, path


class PieceModel:
    """A SentencePiece model's pieces and scores. The score of a segmentation is the sum of its piece scores."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.pieces = Automaton()
        self.byte_ids: dict[int, int] = {}
        # A character boundary is safe to split on if no piece contains its byte pair, since no edge can cross it.
        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        surfaces, edges = [], {}
        for id_ in range(processor.get_piece_size()):
            piece = processor.id_to_piece(id_)
            if processor.is_byte(id_):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = id_
            elif (
                processor.is_control(id_)
                or processor.is_unknown(id_)
                or processor.is_unused(id_)
            ):
                surfaces.append(processor.decode([id_]).encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                edges[piece] = len(piece), (id_,), processor.get_score(id_)
                for pair in pairwise(piece.encode()):
                    self.separable[pair] = False
        for piece in edges:
            suffixes = (piece[start:] for start in range(len(piece)))
            self.pieces.add_word(
                piece, tuple(edges[suffix] for suffix in suffixes if suffix in edges)
            )
        self.pieces.make_automaton()
        self.characters = {piece for piece in edges if len(piece) == 1}
        self.unknown_score = (
            min(score for *_, score in edges.values()) - UNKNOWN_PENALTY
        )
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.added_prefix = b" " if processor.normalize("a").startswith(SPACE) else b""
        self.memo = WordCache(
            lambda words: pa.array(map(self._best_path, words), _BEST_PATH_TYPE)
        )

    def lattice(self, normalized: str) -> Lattice:
        """Build the lattice for a normalized text.

        All pieces ending at a position are suffixes of the longest one, so positions can share edge tuples.
        """
        edges_by_end: Lattice = [()] * (len(normalized) + 1)
        for last, edges in self.pieces.iter(normalized):
            if len(edges) > len(edges_by_end[last + 1]):
                edges_by_end[last + 1] = edges
        if not self.characters.issuperset(normalized):
            for end, character in enumerate(normalized, 1):
                if character not in self.characters:
                    fallback_ids = tuple(
                        self.byte_ids[byte]
                        for byte in character.encode()
                        if byte in self.byte_ids
                    )
                    edges_by_end[end] += (
                        (
                            1,
                            fallback_ids or (self.processor.unk_id(),),
                            self.unknown_score,
                        ),
                    )
        return edges_by_end

    def _best_path(self, word: str) -> tuple[list[int], float, float]:
        """Return the ids and score of a word's best path, and its margin over the second-best path."""
        lattice = self.lattice(word)
        forward = forward_scores(lattice)
        ids = []
        margin = math.inf
        position = len(word)
        while position:
            step = 0
            for length, piece_ids, score in lattice[position]:
                edge_loss = forward[position] - (score + forward[position - length])
                if not (edge_loss or step):
                    step = length
                    ids += piece_ids[::-1]
                elif edge_loss < margin:
                    margin = edge_loss
            position -= step
        return ids[::-1], forward[-1], margin

    def segment(
        self, texts: list[str], n_best: int
    ) -> Iterator[list[tuple[float, np.ndarray]]]:
        """Yield the scores and ids of each text's top `n_best` segmentations, or all of them if there are fewer.

        A text's lattice decomposes into words, whose best paths are cached. The top n paths can only deviate from
        those in the n - 1 words with the smallest margins, so only the lattices of those words are searched.
        """
        normalized = pa.array(
            [self.processor.normalize(text) for text in texts], pa.string()
        )
        words, text_offsets = split_words(
            normalized, lambda data: find_split_offsets(data, self.separable)
        )
        word_paths = self.memo.lookup(words.dictionary).take(words.indices)
        ids = vector(word_paths.field("ids").flatten())
        id_offsets = vector(word_paths.field("ids").offsets)
        scores = vector(word_paths.field("score"))
        margins = vector(word_paths.field("margin"))

        for first, last in pairwise(text_offsets.tolist()):
            candidate_words = sorted(
                (
                    first + np.argsort(margins[first:last], kind="stable")[: n_best - 1]
                ).tolist()
            )
            search_lattice, word_by_position = [()], []
            for word in candidate_words:
                word_edges = self.lattice(words[word].as_py())[1:]
                search_lattice += word_edges
                word_by_position += [word] * len(word_edges)
            starts, ends = [first, *(word + 1 for word in candidate_words)], [
                *candidate_words,
                last,
            ]
            fixed_ids = [
                ids[id_offsets[start] : id_offsets[end]]
                for start, end in zip(starts, ends)
            ]

            segmentations = []
            best_score = float(scores[first:last].sum())
            for loss, path in best_paths(search_lattice, n_best):
                ids_by_word, position = {word: [] for word in candidate_words}, 0
                for length, piece_ids, _ in path:
                    ids_by_word[word_by_position[position]] += piece_ids
                    position += length
                parts = [
                    part
                    for pair in zip(ids_by_word.values(), fixed_ids[1:])
                    for part in pair
                ]
                segmentations.append(
                    (
                        best_score - loss,
                        np.concatenate([fixed_ids[0], *parts], dtype=np.int32),
                    )
                )
            yield segmentations

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Invalid UTF-8 bytes become replacement characters."""
        data, piece_offsets = get_bytes_and_offsets(self.surfaces.take(ids.flatten()))
        text_offsets = piece_offsets[
            np.cumsum([0, *vector(ids.value_lengths().fill_null(0))])
        ]
        raw_texts = (
            data[start:end].tobytes().removeprefix(self.added_prefix)
            for start, end in pairwise(text_offsets)
        )
        return [text.decode(errors="replace") for text in raw_texts]
