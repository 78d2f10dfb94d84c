"""Byte-pair encoding of a single word by backtracking instead of applying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's concatenated text encodes to the same two tokens. The encoder greedily
picks the longest token compatible with the previous one and backtracks if there is none. Each
prefix has a unique encoding, so no position is reached twice and runtime is linear in word length.
"""

import math
from typing import Any

import ahocorasick

# The pair compatibility cache is populated lazily and cleared when it reaches this size.
PAIR_TABLE_SIZE = 170_000
# Code point offset for a word's last symbol, so word-final tokens only match at the end of a word.
_FINAL_SHIFT = 0x10000
_NONE = -1


class BacktrackingEncoder:
    """Encodes words using the ``model`` section of a byte-level BPE tokenizer file."""

    def __init__(self, model: dict[str, Any]):
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(
                f"only BPE models without {', '.join(unsupported)} are supported"
            )
        self._suffix = model.get("end_of_word_suffix") or ""
        vocabulary = model["vocab"]
        token_texts = {token: self._spell(text) for text, token in vocabulary.items()}
        self._width = max(token_texts) + 1
        self._pair_table: dict[int, bool] = {}
        self._merge_ranks: dict[int, int] = {}
        # Maps each reachable token to (merge rank, left token, right token).
        self._origins = {
            t: (_NONE, t, t) for t, text in token_texts.items() if len(text) == 1
        }
        self._add_merges(
            [[vocabulary[t] for t in (a, b, a + b)] for a, b in model["merges"]]
        )

        tokens = {token_texts[token]: token for token in self._origins}
        self._sizes = [0] * self._width
        self._next_shorter = [_NONE] * self._width
        self._automaton = ahocorasick.Automaton()
        for text, token in tokens.items():
            prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (tokens[p] for p in prefixes if p in tokens), _NONE
            )
            self._sizes[token] = len(text)
            self._automaton.add_word(text, (len(text) - 1, token))
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a non-empty word."""
        word = self._spell(word + self._suffix)
        # Matches are ordered by end position, so the last match at each start is the longest.
        longest_match = [_NONE] * len(word)
        for end, (end_offset, token) in self._automaton.iter(word):
            longest_match[end - end_offset] = token
        if _NONE in longest_match:
            raise ValueError("the vocabulary lacks a token for some single symbol")
        sizes = self._sizes
        next_shorter = self._next_shorter
        tokens: list[int] = []
        position, token = 0, longest_match[0]
        while True:
            if not tokens or self.compatible(tokens[-1], token):
                tokens.append(token)
                position += sizes[token]
                if position == len(word):
                    return tokens
                token = longest_match[position]
            else:
                while next_shorter[token] == _NONE:
                    token = tokens.pop()
                    position -= sizes[token]
                token = next_shorter[token]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a valid encoding."""
        pair_key = left * self._width + right
        is_compatible = self._pair_table.get(pair_key)
        if is_compatible is None:
            if len(self._pair_table) >= PAIR_TABLE_SIZE:
                self._pair_table.clear()
            is_compatible = self._pair_table[pair_key] = self._border_survives(
                left, right
            )
        return is_compatible

    def _border_survives(self, left: int, right: int) -> bool:
        """Undo merges at the boundary, latest first, checking that none across it has priority."""
        rank_limit = math.inf
        while self._merge_ranks.get(left * self._width + right, math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank != _NONE:
                # Rank ties go to the leftmost merge, which is the one crossing the boundary.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def _add_merges(self, merges: list[list[int]]) -> None:
        """Register the reachable merges. In a trained model, every merge is reachable."""
        missing_tokens: set[int] = set()
        for rank, (left, right, merged) in enumerate(merges):
            if missing_parts := {
                part for part in (left, right) if part not in self._origins
            }:
                missing_tokens |= missing_parts
            elif self._border_survives(left, right):
                if merged in missing_tokens:
                    raise ValueError(
                        f"merge {rank} produces a token that an earlier merge uses"
                    )
                self._merge_ranks[left * self._width + right] = rank
                self._origins[merged] = (rank, left, right)

    def _spell(self, text: str) -> str:
        """Return the token text with any end-of-word suffix encoded into its last symbol."""
        stem = text.removesuffix(self._suffix)
        return (
            text
            if stem in (text, "")
            else stem[:-1] + chr(ord(stem[-1]) + _FINAL_SHIFT)
        )
