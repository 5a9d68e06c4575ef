"""Batched Viterbi segmentation of words, with one forward step per trie node.

Sorted words are the leaves of a trie in depth-first order. The best segmentation of a prefix does
not depend on what follows, so the stack of forward entries along the current branch is reused by
all words with that prefix.

For a unigram vocabulary, a path's score is the sum of its pieces' log probabilities. BPE scores are
merge ranks, so their sum is meaningless. However, a sequence of pieces is a BPE encoding if and
only if every adjacent pair is the encoding of its own text. A BPE transition therefore scores 0 if
its pair meets this condition and is disallowed otherwise. Exactly one path reaches each node, and
it matches the result of standard BPE merging.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

# Penalty for an unknown character, relative to the rarest piece in a unigram vocabulary.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 2048

# (path score, last piece, backpointer to the previous entry)
Entry = tuple[float, str, "Entry | None"]


class _BoundedCache(dict):
    """A memoization cache that is cleared when it reaches its size limit."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class PieceLattice:
    """Segments words into the pieces in ``scores``, falling back to single unknown characters."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores = scores
        self._unknown = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._forward = self._only_legal if is_bpe else self._likeliest
        self._states: dict[str, tuple] = {}
        self._may_follow: dict[str, _BoundedCache] = {}

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Any order works, but sorted input maximizes prefix reuse."""
        states = [self._state("")]
        entries = [(0.0, "", None)]
        prefix = ""
        for word in words:
            while not word.startswith(prefix):
                prefix = prefix[: min(len(prefix) - 1, len(word))]
            del states[len(prefix) + 1 :], entries[len(prefix) + 1 :]
            state = states[-1]
            for character in word[len(prefix) :]:
                state = state[0][character]
                states.append(state)
                entries.append(self._forward(entries, state[1]))
            prefix, pieces = word, []
            _, piece, prev_entry = entries[-1]
            while prev_entry:
                pieces.append(piece)
                _, piece, prev_entry = prev_entry
            yield pieces[::-1]

    def _state(self, text: str) -> tuple[_BoundedCache, list[tuple]]:
        """Return the automaton state after ``text``: its transitions and the pieces ending there."""
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        if text not in self._states:
            suffixes = (text[start:] for start in range(len(text)))
            pieces = (
                suffix
                for suffix in suffixes
                if suffix in self._scores or len(suffix) == 1
            )
            candidates = [self._ending(piece) for piece in pieces]
            self._states[text] = (
                _BoundedCache(lambda character: self._state(text + character)),
                candidates,
            )
        return self._states[text]

    def _ending(self, piece: str) -> tuple[str, int, float, _BoundedCache]:
        may_follow = self._may_follow.setdefault(
            piece, _BoundedCache(partial(self._stay_apart, piece))
        )
        return piece, -len(piece), self._scores.get(piece, self._unknown), may_follow

    @staticmethod
    def _likeliest(entries: list[Entry], candidates: list[tuple]) -> Entry:
        best = None
        for piece, prev_idx, score, _ in candidates:
            prev_entry = entries[prev_idx]
            if best is None or prev_entry[0] + score > best[0]:
                best = prev_entry[0] + score, piece, prev_entry
        return best

    @staticmethod
    def _only_legal(entries: list[Entry], candidates: list[tuple]) -> Entry:
        for piece, prev_idx, _, may_follow in candidates:
            prev_entry = entries[prev_idx]
            if may_follow[prev_entry[1]]:
                return 0.0, piece, prev_entry
        raise AssertionError("every text has a BPE encoding")

    def _stay_apart(self, right: str, left: str) -> bool:
        """Check whether BPE merging of ``left + right``, best score first, yields the same pieces."""
        symbols, scores = list(left + right), self._scores
        while merges := [
            (scores[a + b], -pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            pos = -max(merges)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])
