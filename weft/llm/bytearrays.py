"""Many texts at once as one NumPy byte array: words, shingles and rolling hashes.

A hash of the bytes (or words) ``i .. j`` is ``(S[j] - S[i]) / B**i`` modulo
2**64, where ``S`` is the running sum of ``value[k] * B**k``; one cumulative sum
therefore gives the hash of every span.  Equal spans always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Lower-cases A-Z, keeps 0-9, a-z and every byte of a non-ASCII character, and
# maps all other ASCII characters to 0.
ALNUM_WORDS = np.arange(256, dtype=np.uint8)
ALNUM_WORDS[65:91] += 32
ALNUM_WORDS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0

# Lower-cases A-Z and maps white space (space, tab to carriage return) to 0.  A
# NUL byte belongs to a word, so it is moved to 0xFF, which UTF-8 never uses.
SPACED_WORDS = np.arange(256, dtype=np.uint8)
SPACED_WORDS[65:91] += 32
SPACED_WORDS[0] = 0xFF
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = 0


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(2 * CHUNK_BYTES, n + 1)
            made = []
            for base in (_BASE, _INVERSE):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                made.append(np.cumprod(factors, dtype=np.uint64))
            self.up, self.down = made
        return self.up, self.down


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Spans:
    """Hashes of arbitrary spans of one value array."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _POWERS.upto(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def text_chunks(
    batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a batch into runs of whole texts of about ``limit`` bytes.

    Yields ``(first row, end row, bytes, offsets)`` with the UTF-8 bytes of the
    rows' texts one after the other and ``len(rows) + 1`` offsets into them.
    Null counts as empty; a text longer than ``limit`` is a chunk of its own.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(n, max(end, row + 1))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of several texts.

    ``starts`` and ``ends`` are byte positions, ``first`` the index of each text's
    first word (and, last, the number of words), ``hashes`` the words' hashes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> None:
        self.bytes = alphabet[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.bytes != 0
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = Spans(self.bytes).hash(self.starts, self.ends)
        self._spans: Spans | None = None

    def text_of(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def spans(self) -> Spans:
        """Hashes of runs of words."""
        if self._spans is None:
            self._spans = Spans(self.hashes)
        return self._spans

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        text = self.text_of()
        starts = starts[text[: len(starts)] == text[size - 1 :]] if len(starts) else starts
        return starts, self.spans().hash(starts, starts + size)

    def phrase(self, start: int, size: int) -> str:
        """``size`` words from ``start`` on, joined by single spaces."""
        return b" ".join(
            self.bytes[a:b].tobytes() for a, b in zip(self.starts[start : start + size], self.ends[start : start + size])
        ).decode("utf-8", "replace")
