"""Batch Viterbi segmentation that reuses computation across words with a common prefix."""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

from holdfast.llm.piece_model import PieceModel

_CACHE_SIZE = 2**17

# State of a trie node: the score and last piece of its prefix's best segmentation, and the longest
# suffix of that prefix that can start a piece. The piece is empty at the root and for an
# out-of-vocabulary character.
ForwardState = tuple[float, str, str]


class SharedPrefixViterbi:
    """Segments sorted words by traversing their trie depth-first, storing only the current path.

    Unigram models use the highest-scoring path. BPE scores are merge ranks, not probabilities, so
    BPE models allow a transition only between pieces that would remain adjacent after merging.
    Exactly one path is valid (Berglund and van der Merwe, 2023): the BPE encoding.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._unknown_score = min(model.scores.values()) - 10
        prefixes = {piece[:end] for piece in model.ids for end in range(len(piece) + 1)}
        self._pieces_ending = lru_cache(_CACHE_SIZE)(
            partial(_find_suffix_pieces, model, prefixes)
        )
        self._may_follow = lru_cache(_CACHE_SIZE)(partial(_is_valid_bpe_pair, model))

    def encode(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids for each word."""
        path: list[ForwardState] = [(0.0, "", "")]
        prev_word = ""
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for next_char in word[prefix_len:]:
                path.append(self._forward(path, next_char))
            yield self._trace_back(word, path)
            prev_word = word

    def _forward(self, path: list[ForwardState], char: str) -> ForwardState:
        """Compute the state that extends ``path`` by ``char`` from its ancestors' forward scores."""
        scores = self._model.scores
        suffix, pieces = self._pieces_ending(path[-1][2] + char)
        best = (
            None if char in scores else (path[-1][0] + self._unknown_score, "", suffix)
        )
        for piece in pieces:
            prev_score, prev_piece, _ = path[-len(piece)]
            if self._model.merges:
                if self._may_follow(prev_piece, piece):
                    return prev_score + scores[piece], piece, suffix
            elif best is None or prev_score + scores[piece] > best[0]:
                best = (prev_score + scores[piece], piece, suffix)
        return best

    def _trace_back(self, word: str, path: list[ForwardState]) -> list[int]:
        model, ids, end = self._model, [], len(word)
        while end:
            piece = path[end][1]
            end -= len(piece) or 1
            if piece:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(
                    model.byte_ids[byte] for byte in reversed(word[end].encode())
                )
            elif ids[-1:] != [model.unknown_id]:
                ids.append(model.unknown_id)
        return ids[::-1]


def _find_suffix_pieces(
    model: PieceModel, beginnings: set[str], tail: str
) -> tuple[str, list[str]]:
    """Return the longest suffix of ``tail`` that can start a piece, and the pieces it ends with.

    Pieces are ordered longest first.
    """
    while tail not in beginnings:
        tail = tail[1:]
    return tail, [tail[i:] for i in range(len(tail)) if tail[i:] in model.ids]


def _is_valid_bpe_pair(model: PieceModel, left: str, right: str) -> bool:
    """Check whether BPE-merging ``left + right``, best pair first, yields the same two pieces."""
    get_score = model.scores.get
    symbols = list(left + right)
    while scores := [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]:
        if (best_score := max(scores)) == -math.inf:
            break
        merge_index = scores.index(best_score)
        symbols[merge_index] += symbols.pop(merge_index + 1)
    return symbols == ([left, right] if left else [right])
