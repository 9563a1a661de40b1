"""Batched Viterbi segmentation that reuses computation across common word prefixes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

# SentencePiece scores an unknown character this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 500_000


class Lattice:
    """A segmentation lattice whose edges are vocabulary pieces between positions in a word.

    For a unigram model, the best path maximizes the sum of its piece scores. With ``merges`` (BPE),
    a piece may only follow another if running BPE on their concatenation yields those same two
    pieces. Exactly one path satisfies this constraint, and it is the word's BPE segmentation.

    An out-of-vocabulary character falls back to the ``byte_ids`` of its UTF-8 bytes. Without
    ``byte_ids``, each run of such characters maps to a single ``unknown_id``.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        merges: bool,
        unknown_id: int,
        byte_ids: Sequence[int] = (),
    ) -> None:
        self._ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._merges = merges
        self._unknown_id = unknown_id
        self._byte_ids = byte_ids
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._neighbours: dict[tuple[str, str], bool] = {}
        edges = {
            piece: (len(piece), piece, score) for piece, score in self._scores.items()
        }
        prefixes = {""} | {
            piece[: end + 1] for piece in pieces for end in range(len(piece))
        }
        # Map each piece prefix to the pieces that are suffixes of it, longest first.
        self._arrivals = {
            prefix: tuple(
                edges[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in edges
            )
            for prefix in prefixes
        }

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids for each word.

        Iterating over sorted words is a depth-first traversal of their trie. ``path`` holds the
        trie nodes down to the current word, each with its forward score, its last piece ("" if
        unknown) and its longest suffix that is a prefix of some piece. Nodes in the common prefix
        are reused for the next word, so each node is scored once.
        """
        incoming_edges = self._arrivals
        pair_cache = self._neighbours
        merges = self._merges
        path, prev_word = [(0.0, "", "")], ""
        for word in words:
            prefix_len = 0
            for left, right in zip(prev_word, word):
                if left != right:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            suffix = path[-1][2]
            for character in word[prefix_len:]:
                suffix += character
                while suffix not in incoming_edges:
                    suffix = suffix[1:]
                best = None
                for length, piece, score in incoming_edges[suffix]:
                    forward_score, prev_piece, _ = path[-length]
                    if merges:
                        allowed = pair_cache.get((prev_piece, piece))
                        if allowed or (
                            allowed is None and self._may_follow(prev_piece, piece)
                        ):
                            best = (forward_score + score, piece, suffix)
                            break
                    elif best is None or forward_score + score > best[0]:
                        best = (forward_score + score, piece, suffix)
                if character not in self._ids:
                    forward_score = path[-1][0] + self._unknown_score
                    if best is None or forward_score > best[0]:
                        best = (forward_score, "", suffix)
                path.append(best)
            yield self._trace_back(word, path)
            prev_word = word

    def _trace_back(self, word: str, path: list[tuple]) -> list[int]:
        ids, end = [], len(word)
        while end:
            piece = path[end][1]
            if piece:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in word[end - 1].encode()[::-1]]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
            end -= len(piece) or 1
        ids.reverse()
        return ids

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Check whether best-first BPE merging of the two pieces' characters reproduces them."""
        parts = list(prev_piece + piece)
        scores = self._scores
        while candidates := [
            (-scores[pair], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if (pair := left + right) in scores
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(self._neighbours) >= _PAIR_CACHE_SIZE:
            self._neighbours.clear()
        allowed = parts == ([prev_piece, piece] if prev_piece else [piece])
        self._neighbours[prev_piece, piece] = allowed
        return allowed
