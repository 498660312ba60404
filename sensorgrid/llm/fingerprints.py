"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The size of such a sketch follows the document, so a page can be found inside a
book: the share of the page's hashes that the book has estimates how much of
the page it contains. Sketches merge by union. Where no hash is below the
threshold, the smallest one is kept alone; a merge keeps it only if the union
has none below either, so merging stays exact for short texts too. Half of all
hashes are kept, since short texts have few; 32 bits of each are enough to
compare two documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sensorgrid.llm.near_duplicates import distinct_shingles

FRACTION = 2
"""One hash in so many is kept."""
CUT = np.uint32((1 << 32) // FRACTION)


def merge(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of all texts together, from their sketches."""
    hashes = np.unique(np.concatenate(sketches)) if sketches else np.zeros(0, np.uint32)
    below = hashes < CUT
    return hashes[below] if below.any() else hashes[:1]


def sketches(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The ascending hashes kept of each text's ``width``-word shingles; none for a null or empty text."""
    hashes, bounds = distinct_shingles(texts, width)
    hashes, ends = (hashes >> np.uint64(32)).astype(np.uint32), bounds.tolist()
    kept = [hashes[a : max(a + int(np.searchsorted(hashes[a:b], CUT)), min(a + 1, b))] for a, b in zip(ends[:-1], ends[1:])]
    return [np.unique(sketch) for sketch in kept]


def as_text(sketch: np.ndarray) -> str:
    """The sketch as lowercase hexadecimal digits, 8 for each hash."""
    return sketch.astype(">u4").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), dtype=">u4").astype(np.uint32)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    if not len(a) or not len(b):
        return 0
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of all shingles of two texts that both have; 1 for two empty texts."""
    common = _common(a, b)
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """The estimated share of one text's shingles that the other has; 1 if it has none."""
    return _common(part, whole) / len(part) if len(part) else 1.0
