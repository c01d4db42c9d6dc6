"""Greedy string tiling of two token sequences (Wise, "String similarity via greedy string tiling
and running Karp-Rabin matching", 1993).

The algorithm repeatedly marks the longest match between unmarked tokens as a *tile*. Tiles never
overlap but may appear in any order, so reordered passages are still detected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 32
_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**61 - 1

Tokens = Sequence[int | None]


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(pattern: Tokens, text: Tokens, min_match: int) -> list[Tile]:
    """Return the tiles of at least ``min_match`` tokens, longest first. ``None`` never matches.

    Ties are broken by the earliest position in the pattern, then in the text.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        queue = [
            (-n, p, t)
            for p, t, n in _find_maximal_matches(pattern, text, search_length)
        ]
        heapify(queue)
        while queue:
            negated_length, p, t = heappop(queue)
            match = Tile(p, t, -negated_length)
            parts = list(_split_unmarked_tiles(pattern, text, match))
            if parts == [match]:
                pattern[p : p + match.length] = text[t : t + match.length] = [
                    None
                ] * match.length
                tiles.append(match)
                continue
            for p, t, length in parts:
                if length >= search_length:
                    heappush(queue, (-length, p, t))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[Tile]:
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(start)
    if not starts_by_hash:
        return

    def tokens_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return in_bounds and pattern[p] is not None and pattern[p] == text[t]

    for t, window_hash in _rolling_hashes(text, min_length):
        for p in starts_by_hash.get(window_hash, ()):
            if not tokens_match(p - 1, t - 1):
                length = 0
                while tokens_match(p + length, t + length):
                    length += 1
                if length >= min_length:
                    yield Tile(p, t, length)


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
    outgoing_weight = pow(_HASH_BASE, length, _HASH_MODULUS)
    window_hash = n_unmarked = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = n_unmarked = 0
            continue
        n_unmarked += 1
        outgoing = tokens[end - length] if n_unmarked > length else 0
        window_hash = (
            window_hash * _HASH_BASE + token - outgoing * outgoing_weight
        ) % _HASH_MODULUS
        if n_unmarked >= length:
            yield end - length + 1, window_hash


def _split_unmarked_tiles(pattern: Tokens, text: Tokens, match: Tile) -> Iterator[Tile]:
    p, t, length = match
    for is_marked, run in groupby(
        range(length), lambda k: None in (pattern[p + k], text[t + k])
    ):
        if not is_marked:
            offsets = list(run)
            yield Tile(p + offsets[0], t + offsets[0], len(offsets))
