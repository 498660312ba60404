"""Packing tokenized documents into fixed windows by best-fit decreasing.

Documents are cut into full windows first; what is left of each goes, longest
first, into the open window with the least room that still holds it. A segment
tree over the possible amounts of room finds that window in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.shingles import text_slices
from sensorgrid.llm.tokens import BATCH_BYTES, word_tokenizer
from sensorgrid.session import shared_dir, ship_package

GROUP_PIECES = 100_000
"""Pieces that one task packs. A larger group wastes no less: its windows are full but for a few."""


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): each document's ids and ``end_id``, cut into pieces of at most ``window``.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null or empty text is
    one piece with ``end_id`` alone. All pieces but a document's last are full.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", BATCH_BYTES):
                ids, bounds = word_tokenizer(tokenizer).encode(part["text"])
                rows = np.arange(part.num_rows)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // window)
                row = np.repeat(rows, pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, sizes[row] - start)
                # pieces follow one another in ids, so their ends are the running sum of their lengths
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row)), pa.array(start), pa.array(length), pa.array(sizes[row]), data.cast(pa.binary())],
                                                 names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset of each piece, given in descending order of length."""
    leaves = 1 << (window).bit_length()
    tree = [0] * (2 * leaves)  # at a leaf: how many open windows have exactly that room; above: their sums
    stacks: dict[int, list[int]] = {}
    places, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    opened = 0

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    for k, length in enumerate(lengths.tolist()):
        # the least room that is at least the length: climb from its leaf until a right neighbour has any, then descend
        node = length + leaves
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            place = stacks[room].pop()
            change(room, -1)
        else:
            room, place = window, opened
            opened += 1
        places[k], offsets[k] = place, window - room
        if room > length:
            stacks.setdefault(room - length, []).append(place)
            change(room - length, 1)
    return places, offsets


def pack(pieces: DataFrame, window: int) -> DataFrame:
    """``pieces`` (any columns, with ``length``) plus ``sequence_id`` and ``offset``: its place in a window.

    The table is written to the checkpoint folder, and its lengths are dealt into
    equal groups, which are packed each on its own. Other columns, ids among them,
    never enter a group: each piece's place is joined to them afterwards.
    """
    shared_dir(pieces.sparkSession)
    ship_package(pieces.sparkSession)
    fixed = pieces.withColumn("piece_id", F.monotonically_increasing_id()).checkpoint()
    groups = -(-fixed.count() // GROUP_PIECES) or 1

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "piece_id"], ascending=[False, True])
        places, offsets = best_fit(frame["length"].to_numpy(), window)
        return pd.DataFrame({"piece_id": frame["piece_id"], "sequence_id": places * groups + frame["group"], "offset": offsets})

    places = (fixed.select("piece_id", "length", F.pmod(F.xxhash64("piece_id"), F.lit(groups)).alias("group"))
              .groupBy("group").applyInPandas(run, "piece_id long, sequence_id long, offset long"))
    return fixed.join(places, "piece_id").select(*pieces.columns, "sequence_id", "offset")
