"""Sorting byte strings in runs, with the lengths of their common prefixes.

A sorted run is front-coded: each string keeps only what differs from the one before.
Runs are merged by a tree of losers that remembers how many bytes each waiting string
shares with the last one put out, and never compares those bytes again.
"""

from __future__ import annotations

from collections.abc import Sequence


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, known to be ``start`` at least."""
    least = min(len(a), len(b))
    while start < least:
        x, y = a[start : start + 64], b[start : start + 64]
        if x != y:
            size = min(len(x), len(y))
            differ = int.from_bytes(x[:size], "big") ^ int.from_bytes(y[:size], "big")
            return start + size - (differ.bit_length() + 7) // 8
        start += 64
    return least


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix lengths and remaining bytes of sorted strings."""
    shared = [0, *map(common_prefix, strings[:-1], strings[1:])][: len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared)]


def decode(shared: Sequence[int], tails: Sequence[bytes]) -> list[bytes]:
    """The strings of a front-coded run."""
    out, last = [], b""
    for n, tail in zip(shared, tails):
        last = last[:n] + tail
        out.append(last)
    return out


def merge(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merges sorted runs given as (shared prefix lengths, strings).

    Returns the (run, place) of each string in sorted order and how many bytes it
    shares with the one before it.
    """
    k = 1
    while k < len(runs):
        k *= 2
    # Bytes shared with the last winner; -1 marks a run that has ended.
    known = [0 if i < len(runs) and len(runs[i][1]) else -1 for i in range(k)]
    heads = [runs[i][1][0] if known[i] == 0 else b"" for i in range(k)]
    place = [0] * k

    def wins(a: int, b: int) -> bool:
        """Whether run a's head goes first; the loser then knows what it shares with it."""
        if known[a] != known[b]:
            return known[a] > known[b]
        if known[a] < 0:
            return True
        x, y = heads[a], heads[b]
        n = common_prefix(x, y, known[a])
        first = n == len(x) or (n < len(y) and x[n] < y[n])
        known[b if first else a] = n
        return first

    losers, level = [0] * k, list(range(k))
    node = k
    while len(level) > 1:
        node //= 2
        above = []
        for i in range(0, len(level), 2):
            a, b = level[i], level[i + 1]
            winner, loser = (a, b) if wins(a, b) else (b, a)
            losers[node + i // 2] = loser
            above.append(winner)
        level = above
    winner = level[0]
    order, shared = [], []
    while known[winner] >= 0:
        at = place[winner]
        order.append((winner, at))
        shared.append(known[winner])
        before, strings = runs[winner]
        at += 1
        place[winner] = at
        if at < len(strings):
            heads[winner], known[winner] = strings[at], before[at]
        else:
            known[winner] = -1
        node = (winner + k) // 2
        while node:
            if wins(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
    return order, shared
