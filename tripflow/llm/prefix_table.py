"""Byte-pair encoding by dynamic programming over prefixes, without applying merges to the text.

Two pieces are compatible if encoding their concatenation yields the same two pieces. A sequence
of pieces is the encoding of its text if and only if all adjacent pieces are compatible. So exactly
one of the pieces that end a prefix is compatible with the last piece of the preceding text. A single
scan records that piece for every prefix, and backtracking through the table recovers the encoding.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cache, lru_cache

import ahocorasick

# Sentinel table entry for the start of the text and for out-of-vocabulary characters.
_NO_PIECE = -1
_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 2**18

# One entry per merge step of a piece: the score, and the first and last parts before the merge.
MergeHistory = list[tuple[float, str, str]]


class PrefixEncoder:
    """BPE encoder over a mapping of piece id to (text, score). Higher scores merge first."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        self._pieces, self._byte_ids = pieces, byte_ids
        self._scores = dict(pieces.values())
        self._automaton = ahocorasick.Automaton()
        for piece_id, (text, _) in pieces.items():
            self._automaton.add_word(text, (piece_id, len(text)))
        self._automaton.make_automaton()
        self._history = cache(self._merge)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)

    def _merge(self, piece_id: int) -> MergeHistory | None:
        """Return the merges that build a piece from its characters, or None if unreachable."""
        parts = list(self._pieces[piece_id][0])
        history = []
        while True:
            scores = [
                self._scores.get(a + b, _NO_MERGE_SCORE)
                for a, b in zip(parts, parts[1:])
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            history.append((best_score, parts[0], parts[-1]))
            if best_score == _NO_MERGE_SCORE:
                return history if len(parts) == 1 else None
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _test_pair(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges in score order and check that no cross-boundary merge wins."""
        right_history = self._history(right_id)
        if right_history is None or left_id == _NO_PIECE:
            return right_history is not None
        left_history = self._history(left_id)
        left_step = right_step = 0
        while True:
            left_score, _, left_suffix = left_history[left_step]
            right_score, right_prefix, _ = right_history[right_step]
            boundary_score = self._scores.get(
                left_suffix + right_prefix, _NO_MERGE_SCORE
            )
            # Ties go to the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_step += 1
            elif left_score > _NO_MERGE_SCORE:
                left_step += 1
            else:
                return True

    def last_pieces(self, text: str) -> list[int]:
        """Return the last piece id in the encoding of each non-empty prefix of ``text``."""
        # The extra entry lets index -1 represent the empty prefix.
        table = [_NO_PIECE] * (len(text) + 1)
        is_compatible = self._compatible
        resolved_end = -1
        for end, (piece_id, length) in self._automaton.iter(text):
            if end != resolved_end and is_compatible(table[end - length], piece_id):
                table[end], resolved_end = piece_id, end
        return table[:-1]

    def encode(self, text: str) -> list[int]:
        """Encode text to token ids, using UTF-8 byte fallback for out-of-vocabulary characters."""
        table, ids, end = self.last_pieces(text), [], len(text) - 1
        while end >= 0:
            piece_id = table[end]
            if piece_id == _NO_PIECE:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
                end -= 1
            else:
                ids.append(piece_id)
                end -= len(self._pieces[piece_id][0])
        return ids[::-1]
