"""Byte-pair encoding (BPE) by dynamic programming over a word's prefixes, without applying merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields the same two tokens (Berglund and van der Merwe, 2023).
So among the tokens that are suffixes of a given prefix, exactly one is compatible with the last
token of the prefix preceding it. Backtracking through these last tokens from the end of the word
yields its encoding.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

# Code point offset that distinguishes end-of-word symbols from the 256 regular byte symbols.
_WORD_END_SHIFT = 0x1000
# Sentinel ranks that sort before and after every merge rank.
_UNMERGED, _NEVER = -1, 10**9
_PAIR_CACHE_SIZE = 80_000


class PrefixEncoder:
    """BPE encoder for words of byte symbols. The vocabulary's `merges` must be in rank order."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ) -> None:
        self._shift = _WORD_END_SHIFT if end_of_word_suffix else 0
        vocab_size = max(ids.values()) + 1
        # Indexed by token id: the rank of the merge that creates it, its left and right parts,
        # and the ranks of its merges with a following token.
        self._born = [_UNMERGED] * vocab_size
        self._left_part = [0] * vocab_size
        self._right_part = [0] * vocab_size
        self._ranks: list[dict[int, int]] = [{} for _ in range(vocab_size)]
        token_symbols = {}
        for symbol in (token for token in ids if len(token) == 1):
            token_symbols[ids[symbol]] = symbol
            token_symbols[ids[symbol + end_of_word_suffix]] = self._ended(symbol)

        for rank, (first, second) in enumerate(merges):
            left, right, token = ids[first], ids[second], ids[first + second]
            # A merge is unreachable if earlier merges prevent its two parts from being adjacent.
            if (
                left in token_symbols
                and right in token_symbols
                and self._compatible(left, right)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self._ranks[left][right] = self._born[token] = rank
                self._left_part[token], self._right_part[token] = left, right

        self._suffixes = ahocorasick.Automaton()
        for token, symbols in token_symbols.items():
            self._suffixes.add_word(symbols, (token, len(symbols)))
        self._suffixes.make_automaton()
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word as token ids, in time linear in its length."""
        last_tokens: list[tuple[int, int] | None] = [None] * len(word)
        for end, (token, length) in self._suffixes.iter(self._ended(word)):
            if last_tokens[end] is None:
                prev_end = end - length
                if prev_end < 0 or self._may_follow(last_tokens[prev_end][0], token):
                    last_tokens[end] = token, prev_end
        tokens, end = [], len(word) - 1
        while end >= 0:
            token, end = last_tokens[end]
            tokens.append(token)
        return tokens[::-1]

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._shift)

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in an encoding.

        Undoes their merges in reverse rank order to check whether a merge across the token
        boundary would have been applied first.
        """
        token_ranks = self._born
        pair_ranks = self._ranks
        rank_limit = _NEVER
        while pair_ranks[left].get(right, _NEVER) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = self._right_part[left]
            elif token_ranks[right] != _UNMERGED:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = token_ranks[right] + 1
                right = self._left_part[right]
            else:
                return True
        return False
