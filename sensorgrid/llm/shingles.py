"""Hashed words and word shingles of whole text columns, computed on Arrow batches with numpy.

A word is a maximal run of characters other than ASCII white space, with A-Z
lower-cased. All functions treat a null text as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C13)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; one-to-one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_MARKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _byte_codes(breaks: np.ndarray) -> np.ndarray:
    """A random-looking odd number for each byte: equal for a letter's two cases, 0 for what parts words."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[breaks] = 0
    return codes


_SPACE_CODES, _MARK_CODES = _byte_codes(_SPACE), _byte_codes(_MARKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _powers() -> np.ndarray:
    return np.cumprod(np.full(SEGMENT_BYTES, _BASE, dtype=np.uint64))


_POWERS: np.ndarray | None = None


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's bounds in them."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts with A-Z lower-cased, and each text's bounds in them."""
    raw, bounds = _text_bytes(texts)
    return _LOWER[raw], bounds


def word_hashes(texts: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, in order, and each text's bounds in that array.

    With ``letters_only``, every ASCII character but letters and digits parts words too.
    """
    global _POWERS
    breaks, codes = (_MARKS, _MARK_CODES) if letters_only else (_SPACE, _SPACE_CODES)
    if _POWERS is None:
        _POWERS = _powers()
    raw, bounds = _text_bytes(texts)
    inner = np.zeros(len(raw) + 1, dtype=bool)
    inner[bounds] = True
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(raw):
        end = min(len(raw), at + SEGMENT_BYTES)
        if end < len(raw):
            # end at white space or at a text's first byte, so that no word is cut
            edges = np.flatnonzero(breaks[raw[at + 1 : end + 1]] | inner[at + 1 : end + 1])
            if len(edges):
                end = at + 1 + int(edges[-1])
            else:
                while end < len(raw) and not breaks[raw[end]] and not inner[end]:
                    end += 1
        part = raw[at:end]
        filled = ~breaks[part]
        first = filled.copy()
        first[1:] &= ~filled[:-1] | inner[at + 1 : end]
        where = np.flatnonzero(first)
        if len(where):
            powers = _POWERS if len(part) <= len(_POWERS) else np.cumprod(np.full(len(part), _BASE, dtype=np.uint64))
            sums = np.add.reduceat(codes[part] * powers[: len(part)], where)
            # the sum carries the word's position as a factor; its inverse takes that out
            hashes.append(mix(sums * _inverse_powers(where)))
            starts.append(where + at)
        at = end
    words, at = np.concatenate(hashes), np.concatenate(starts)
    return words, np.searchsorted(at, bounds)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _inverse_powers(exponents: np.ndarray) -> np.ndarray:
    """The inverse base to each exponent, from tables of its powers by 4096."""
    low = np.concatenate([[np.uint64(1)], np.cumprod(np.full(4095, _INVERSE, dtype=np.uint64))])
    step = np.uint64(pow(int(_INVERSE), 4096, 1 << 64))
    high = np.concatenate([[np.uint64(1)], np.cumprod(np.full(int(exponents[-1]) >> 12, step, dtype=np.uint64))])
    return low[exponents & 4095] * high[exponents >> 12]


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of ``width`` words, in order and with repeats, and each text's bounds.

    A text with fewer words gives one hash, of all its words; one without words gives none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    n = len(words) - width + 1
    rolled = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(width if n > 0 else 0):
        rolled = rolled * _STEP + words[k : k + n]
    rolled = mix(rolled)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(bounds[:-1] - ends[:-1], made) + np.arange(ends[-1])
    short = np.repeat(counts < width, made)
    out = np.zeros(ends[-1], dtype=np.uint64)
    out[~short] = rolled[first[~short]]
    for row in np.flatnonzero((counts < width) & (counts > 0)):
        h = int(counts[row])
        for w in words[bounds[row] : bounds[row + 1]].tolist():
            h = (h * int(_STEP) + w) & 0xFFFFFFFFFFFFFFFF
        out[ends[row]] = mix(np.array([h ^ 0x5BD1E995], dtype=np.uint64))[0]
    return out, ends


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most_bytes`` of text, so that work arrays stay small; long texts stay whole.

    After each slice, Arrow gives freed memory back: Spark's Python workers live on and would keep it.
    """
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most_bytes)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()
