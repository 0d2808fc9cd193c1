"""SentencePiece word segmentation using a Viterbi search that reuses common prefixes.

Processing words in sorted order is a depth-first traversal of their trie. The forward pass keeps
a stack with the best final piece for each prefix of the current word. Moving to the next word
unwinds the stack to the common prefix, so each trie node is evaluated once.

The best path depends on the model type. A unigram model maximises the sum of scores. BPE scores
are merge ranks and cannot be summed, and only one path is valid: the one in which each pair of
adjacent pieces is the result of applying the merges to their concatenation. Allowing only those
transitions gives exactly the same pieces as running BPE on the whole word.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

_PAIR_CACHE_SIZE = 2**17

# A unigram model scores an out-of-vocabulary character this far below its rarest piece.
_UNKNOWN_PENALTY = 10.0


class Lattice:
    """Viterbi search over the pieces in ``scores``. Any single character is also a valid piece."""

    def __init__(self, scores: dict[str, float], merging: bool):
        self._scores, self._merging = scores, merging
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_survives_merges, scores)
        )
        # Map each piece prefix to the pieces that are suffixes of it, longest first.
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        self._endings = {
            prefix: (
                *(prefix[i:] for i in range(len(prefix) - 1) if prefix[i:] in scores),
                prefix[-1],
            )
            for prefix in prefixes
        }

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Sorting ``words`` maximises prefix reuse."""
        suffix_pieces = self._endings
        step = self._merged_step if self._merging else self._likeliest_step
        # One entry per prefix: (last piece, score, longest suffix that is a prefix of a piece).
        path, prev_word = [("", 0.0, "")], ""
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            suffix = path[-1][2]
            for next_char in word[prefix_length:]:
                suffix += next_char
                while suffix and suffix not in suffix_pieces:
                    suffix = suffix[1:]
                piece, score = step(
                    path, suffix_pieces[suffix] if suffix else (next_char,)
                )
                path.append((piece, score, suffix))
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := path[end][0])
                end -= len(piece)
            yield pieces[::-1]

    def _likeliest_step(
        self, path: list[tuple], pieces: tuple[str, ...]
    ) -> tuple[str, float]:
        scores = (self._scores.get(piece, self._unknown_score) for piece in pieces)
        candidates = (
            (piece, path[-len(piece)][1] + score)
            for piece, score in zip(pieces, scores)
        )
        return max(candidates, key=lambda candidate: candidate[1])

    def _merged_step(
        self, path: list[tuple], pieces: tuple[str, ...]
    ) -> tuple[str, float]:
        for piece in pieces[:-1]:
            if self._may_follow(path[-len(piece)][0], piece):
                return piece, 0.0
        return pieces[-1], 0.0


def _survives_merges(scores: dict[str, float], before: str, piece: str) -> bool:
    """Return whether greedy BPE merging of ``before + piece`` leaves ``piece`` as the last token."""
    symbols = list(before + piece)
    while len(symbols[-1]) <= len(piece):
        best_index, best_score = None, float("-inf")
        for i, (left, right) in enumerate(pairwise(symbols)):
            if (score := scores.get(left + right, best_score)) > best_score:
                best_index, best_score = i, score
        if best_index is None:
            break
        symbols[best_index] += symbols.pop(best_index + 1)
    return symbols[-1] == piece
