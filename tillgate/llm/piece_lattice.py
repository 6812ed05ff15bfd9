"""SentencePiece segmentation of a text chunk, computed as a best path in max-plus algebra.

The state at a chunk boundary is the piece that covers the character before the boundary. A chunk's transfer
matrix holds the best score from each state at its start to each state at its end.

A unigram model scores a transition by its piece. A BPE model has no path scores, but its encoding is the only
sequence in which every adjacent pair of pieces re-encodes to the same pair (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). Those transitions score 0 and all others -inf, so the best path is the exact encoding.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

Span = tuple[int, int]


class PieceModel:
    """A unigram or BPE model, loaded from the bytes of its ``.model`` file."""

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto.FromString(serialized)
        piece_types = model_format.ModelProto.SentencePiece
        model_types = model_format.TrainerSpec
        if model.trainer_spec.model_type not in (model_types.UNIGRAM, model_types.BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        self.serialized = serialized
        self.is_bpe = model.trainer_spec.model_type == model_types.BPE
        self.byte_fallback = model.trainer_spec.byte_fallback
        self.longest = max(
            len(piece.piece)
            for piece in model.pieces
            if piece.type == piece_types.NORMAL
        )
        self.special = frozenset(
            i
            for i, piece in enumerate(model.pieces)
            if piece.type != piece_types.NORMAL
        )
        self.unknown_score = (
            min(piece.score for piece in model.pieces) - _UNKNOWN_PENALTY
        )
        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = (
            model.normalizer_spec.remove_extra_whitespaces
        ) = False
        self._for_normalized = model.SerializeToString()

    def processor(self, normalized: bool = False) -> SentencePieceProcessor:
        """Return a SentencePiece processor that skips normalization if the input is already ``normalized``."""
        return SentencePieceProcessor(
            model_proto=self._for_normalized if normalized else self.serialized
        )


class Lattice:
    """Segmentation lattice over ``text[start:end]``.

    The text must be normalized and extend beyond the chunk by the maximum piece length.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.processor = model.processor(normalized=True)
        self._id = lru_cache(65_536)(self._id)
        self._step = lru_cache(65_536)(self._step)
        # Text with no forced boundary is slow to search, but usually repeats one pattern across chunks, so cache it.
        self.transfer_matrix = lru_cache(32)(self.transfer_matrix)
        self.backtrace = lru_cache(32)(self.backtrace)

    def _id(self, piece: str) -> int | None:
        piece_id = self.processor.piece_to_id(piece)
        return None if piece_id in self.model.special else piece_id

    def _ids(self, text: str) -> list[int]:
        piece_id = self._id(text) if len(text) <= self.model.longest else None
        return self.processor.encode(text) if piece_id is None else [piece_id]

    def _step(self, previous: str, piece: str) -> float:
        if self.model.is_bpe:
            return (
                0.0
                if self.processor.encode(previous + piece)
                == self._ids(previous) + self._ids(piece)
                else -np.inf
            )
        if self._id(piece) is None:
            return self.model.unknown_score if piece else 0.0
        return self.processor.get_score(self._id(piece))

    def _ends(self, text: str, start: int) -> list[int]:
        """Return the end offsets of pieces beginning at ``start``. A single character counts even if unknown."""
        candidate_ends = range(
            start + 2, min(start + self.model.longest, len(text)) + 1
        )
        return [
            start + 1,
            *[end for end in candidate_ends if self._id(text[start:end]) is not None],
        ]

    def _states(self, text: str, boundary: int) -> list[Span]:
        starts = range(max(boundary - self.model.longest, 0), boundary)
        return [
            (start, end)
            for start in starts
            for end in self._ends(text, start)
            if end >= boundary
        ] or [(0, 0)]

    def _settled(self, text: str, start: int, end: int) -> Span | None:
        """Return the span between the first and last forced boundaries (offsets that no piece crosses).

        Its segmentation is the same on every path, so it is a single transition whose score does not matter.
        """

        def is_forced_boundary(offset: int) -> bool:
            starts = reversed(range(max(offset - self.model.longest, 0), offset))
            return all(
                self._ends(text, piece_start)[-1] <= offset for piece_start in starts
            )

        first = next(filter(is_forced_boundary, range(start, end)), end)
        last = next(filter(is_forced_boundary, reversed(range(first, end))), first)
        return (first, last) if last - first > self.model.longest else None

    def _forward(
        self, text: str, start: int, end: int, entry_states: list[Span]
    ) -> tuple[np.ndarray, dict[Span, Span]]:
        """Run the Viterbi forward pass.

        Return the best scores from ``entry_states`` to the states at ``end``, and backpointers for the first entry.
        """
        fixed_span = self._settled(text, start, end)
        exit_states = self._states(text, end)
        scores_by_end = defaultdict(dict)
        predecessors = {}
        for span, scores in zip(
            entry_states, np.where(np.eye(len(entry_states)), 0.0, -np.inf), strict=True
        ):
            scores_by_end[span[1]][span] = scores

        def get_piece(span: Span) -> str:
            return "" if span == fixed_span else text[slice(*span)]

        while scores_by_end and (position := min(scores_by_end)) < end:
            incoming = [
                (span, get_piece(span), scores)
                for span, scores in scores_by_end.pop(position).items()
            ]
            for stop in (
                [fixed_span[1]]
                if fixed_span and position == fixed_span[0]
                else self._ends(text, position)
            ):
                span, best = (position, stop), None
                next_piece = get_piece(span)
                for prev_span, prev_piece, scores in incoming:
                    if (step_score := self._step(prev_piece, next_piece)) > -np.inf:
                        if best is None or scores[0] + step_score > best[0]:
                            predecessors[span] = prev_span
                        best = (
                            scores + step_score
                            if best is None
                            else np.maximum(best, scores + step_score)
                        )
                if best is not None:
                    scores_by_end[stop][span] = best
        unreachable = np.full(len(entry_states), -np.inf)
        return (
            np.column_stack(
                [scores_by_end[span[1]].get(span, unreachable) for span in exit_states]
            ),
            predecessors,
        )

    def transfer_matrix(self, text: str, start: int, end: int) -> np.ndarray:
        return self._forward(text, start, end, self._states(text, start))[0]

    def backtrace(
        self, text: str, start: int, end: int, entry: int, leave: int
    ) -> list[int]:
        """Return the ids of pieces that begin in the chunk, on the best path from state ``entry`` to ``leave``."""
        entry_span, span = (
            self._states(text, start)[entry],
            self._states(text, end)[leave],
        )
        predecessors = self._forward(text, start, end, [entry_span])[1]
        path = []
        while span != entry_span:
            path.append(span)
            span = predecessors[span]
        return [
            piece_id
            for span in reversed(path)
            for piece_id in self._ids(text[slice(*span)])
        ]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two consecutive segments' transfer matrices. The product is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(
    matrices: Sequence[np.ndarray], entry: int, leave: int | None
) -> list[int]:
    """Return the state at each segment boundary, including both ends, on the best path from ``entry`` to ``leave``.

    If ``leave`` is None, the path ends in the highest-scoring state.
    """
    scores, backpointers = matrices[0][entry], []
    for matrix in matrices[1:]:
        path_scores = scores[:, None] + matrix
        scores = path_scores.max(axis=0)
        backpointers.append(path_scores.argmax(axis=0))
    states = [int(scores.argmax()) if leave is None else leave]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return [entry, *reversed(states)]
