"""DartMinHash: signatures whose agreement estimates weighted Jaccard similarity.

Each element owns a region as wide as its weight.  Hash functions throw the same darts
at it in every text that holds it; a dart has a coordinate and an arrival time.  A
signature keeps, for each coordinate, the earliest dart that hit one of the text's
regions.  Time runs in intervals that double at first, and a text leaves as soon as all its
coordinates are filled, so the work hardly depends on its length.
"""

from __future__ import annotations

import numpy as np

from weft.llm.bytearrays import mix

FIRST_INTERVAL, LAST_INTERVAL = 2.0**-6, 16.0


def unit_elements(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Splits whole-number weights into elements of weight one.

    The n-th repeat of a hash within a text becomes an element of its own, the same
    in every text with at least n repeats.  Returns texts and hashes, sorted by text.
    """
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    place = np.arange(len(hashes))
    repeat = place - np.maximum.accumulate(np.where(new, place, 0))
    return texts, mix(hashes + repeat.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def signatures(texts: np.ndarray, elements: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """``size`` coordinates for each of ``n_texts`` texts; zeros for texts without elements.

    ``texts`` gives the text of each unit element.
    """
    kept = np.zeros(n_texts * size, np.uint64)
    filled = np.zeros(n_texts * size, bool)
    interval, length, elapsed = 0, FIRST_INTERVAL, 0.0
    while len(texts):
        # The number of darts at each element in this interval is Poisson distributed.
        salt = np.uint64((interval + 1) * 0x9FB21C651E98DF25 & (2**64 - 1))
        chance = (mix(elements ^ salt) >> np.uint64(11)) * 2.0**-53
        hit = np.flatnonzero(chance >= np.exp(-length))
        steps = np.arange(1, int(length + 12 * length**0.5 + 24))
        upto = np.exp(-length) * np.cumsum(np.concatenate([[1.0], np.cumprod(length / steps)]))
        count = np.searchsorted(upto, chance[hit], side="right")
        at = np.repeat(hit, count)
        number = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        darts = mix(elements[at] + salt * (number + 1).astype(np.uint64))
        slot = texts[at] * size + (darts % np.uint64(size)).astype(np.int64)
        free = ~filled[slot]
        slot, darts = slot[free], darts[free]
        order = np.argsort(mix(darts), kind="stable")  # arrival within the interval
        slot, first = np.unique(slot[order], return_index=True)
        kept[slot], filled[slot] = darts[order][first], True
        open_ = ~filled.reshape(n_texts, size).all(axis=1)
        stay = open_[texts]
        texts, elements = texts[stay], elements[stay]
        interval, elapsed = interval + 1, elapsed + length
        length = min(elapsed, LAST_INTERVAL)
    return kept.reshape(n_texts, size)
