"""Token ids of many texts at once, encoding each distinct word only once."""

from __future__ import annotations

import numpy as np

from weft.llm.bytearrays import Spans

TABLE_BITS = 22
MOST_WORDS = 1_200_000

# Lower-cases A-Z; space and line feed separate words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[10, 32]] = 0

# 0: separator, 1: ASCII letter or digit, 2: ASCII punctuation, 4: anything else.
_KIND = np.full(256, 4, np.uint8)
_KIND[0] = 0
_KIND[[*range(48, 58), *range(97, 123)]] = 1
_KIND[[ord(c) for c in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~']] = 2


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space, never joins
    letters with punctuation, and marks the last token of a unit with ``</w>``.

    Texts are cut where no token can span: at spaces, and between an ASCII letter or
    digit and ASCII punctuation other than the apostrophe of contractions.  The ids of
    each piece are kept in a hash table of fixed size, which starts anew when full.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self._entry = np.zeros(1 << TABLE_BITS, np.int32)
        self._begin = np.zeros(0, np.int64)
        self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text, straight from the tokenizer."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table slot of each hash: its own, or a free one; and whether it is there."""
        slots = (hashes & np.uint64(len(self._keys) - 1)).astype(np.int64)
        kept = self._keys[slots]
        open_ = np.flatnonzero((kept != hashes) & (kept != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self._keys) - 1)
            kept = self._keys[slots[open_]]
            open_ = open_[(kept != hashes[open_]) & (kept != 0)]
        return slots, self._keys[slots] == hashes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        made: list[np.ndarray] = [None] * len(words)
        plain = [i for i, w in enumerate(words) if w.isalpha() and w.islower()]
        for at in range(0, len(plain), 60):
            some = plain[at : at + 60]
            ids = self.ids(" ".join([words[i] for i in some]))
            ends = (np.flatnonzero(self._closes[ids]) + 1).tolist()
            for i, a, b in zip(some, [0, *ends], ends):
                made[i] = ids[a:b]
        made = [self.ids(w) if ids is None else ids for ids, w in zip(made, words)]
        size = np.fromiter(map(len, made), np.int64, len(made))
        begin = len(self._ids) + np.cumsum(size) - size
        entries = len(self._size) + np.arange(len(words), dtype=np.int32)
        self._begin, self._size = np.append(self._begin, begin), np.append(self._size, size)
        self._ids = np.concatenate([self._ids, *made])
        left = np.arange(len(words))
        while len(left):  # words that want the same free slot take turns
            slots, _ = self._find(hashes[left])
            self._keys[slots] = hashes[left]
            won = self._keys[slots] == hashes[left]
            self._entry[slots[won]] = entries[left[won]]
            left = left[~won]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[i]:offsets[i + 1]]`` one after the other, and
        where each text's ids begin (and, last, end)."""
        if b"<|" in data.tobytes():  # special tokens are told by their case
            each = [self.ids(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:])]
            return np.concatenate(each), np.cumsum([0, *map(len, each)])
        text = _LOWER[data]
        kind = np.zeros(len(text) + 2, np.uint8)
        kind[1:-1] = _KIND[text]
        cut = np.zeros(len(text) + 1, bool)
        cut[offsets] = True
        cut |= (kind[1:] ^ kind[:-1]) == 3  # 1 beside 2
        inside = kind != 0
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        hashes = Spans(text).hash(starts, ends) | np.uint64(1)
        if len(self._size) > MOST_WORDS - len(hashes):
            self._clear()
        slots, known = self._find(hashes)
        if not known.all():
            at = np.flatnonzero(~known)
            fresh, first = np.unique(hashes[at], return_index=True)
            at = at[first]
            self._learn(fresh, [text[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            slots, _ = self._find(hashes)
        entry = self._entry[slots]
        size = self._size[entry]
        upto = np.zeros(len(size) + 1, np.int64)
        np.cumsum(size, out=upto[1:])
        ids = self._ids[np.repeat(self._begin[entry] - upto[:-1], size) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]
