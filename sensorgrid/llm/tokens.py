"""Token ids and token counts of whole text columns, equal to those of the tokenizer library.

Texts repeat their words, so an Arrow batch is cut at spaces, where no token of
the supported tokenizers can cross, and only its distinct pieces are encoded.
Pieces of Latin letters, digits and punctuation go through the merges in one
call; the library itself encodes all others (special strings, other scripts,
combining marks), so its rules for those hold as they are.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.shingles import text_slices
from sensorgrid.session import ship_package

BATCH_BYTES = 4 << 20

# Latin letters, digits and punctuation whose case, class and normal form never differ between libraries
_PLAIN = r"[\x21-\x7e\x{a1}-\x{12f}\x{131}-\x{24f}]"
_EMPTY, _SPACE = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
_SPACES = r"[\s\p{Z}\x{85}\x0b\x1c-\x1f]"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the rest from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(other)}


def _library(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _ranks(path: str, end: str = "") -> dict[bytes, int]:
    """The vocabulary as byte strings; a token that ends a word ends in a zero byte."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
    ranks = {}
    for token, rank in spec["model"]["vocab"].items():
        if token not in special:
            closed = bool(end) and token.endswith(end)
            ranks[bytes(letters[c] for c in (token[: -len(end)] if closed else token)) + b"\0" * closed] = rank
    return ranks


class WordTokenizer:
    """Ids of a BPE tokenizer that lower-cases, drops white space and marks word ends."""

    def __init__(self, path: str):
        import tiktoken

        self.library = _library(path)
        ranks = _ranks(path, "</w>")
        self.newline = ranks[b"\n"]
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given words, end to end, and how many each has."""
        plain = np.asarray(pc.and_not(pc.match_substring_regex(words, f"^{_PLAIN}+$"), pc.match_substring(words, "<|")))
        marked = pc.replace_substring_regex(pc.utf8_lower(words.filter(pa.array(plain))),
                                            r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)", "\\1\0")
        ids = np.asarray(self.merges.encode_to_numpy("\n".join([*marked.to_pylist(), ""])), dtype=np.int32)
        ends = np.flatnonzero(ids == self.newline)
        counts = np.zeros(len(words), dtype=np.int64)
        if plain.any():
            counts[plain] = np.diff(ends, prepend=-1) - 1
        others = self.library.encode_batch_fast(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)
        counts[~plain] = [len(x.ids) for x in others]
        out = np.empty(int(counts.sum()), dtype=np.int32)
        from_merges = np.repeat(plain, counts)
        out[from_merges] = ids[ids != self.newline]
        out[~from_merges] = [i for x in others for i in x.ids]
        return out, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and each text's bounds in them."""
        pieces = pc.split_pattern_regex(texts.fill_null("").cast(pa.large_string()), r"[ \n]+")
        words = pieces.flatten().dictionary_encode()
        ids, counts = self._distinct(words.dictionary)
        which = words.indices.to_numpy()
        starts, lengths = (np.cumsum(counts) - counts)[which], counts[which]
        ends = np.cumsum(lengths)
        at = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.concatenate([[0], ends])[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        return ids[at], bounds


class TokenCounter:
    """How many tokens a byte-level BPE tokenizer makes of a text.

    Each vocabulary string is encoded once by the library. Those that come back
    as one token are proven whole: a piece that equals one counts as 1 without
    any merging. Only the remaining pieces are merged.
    """

    def __init__(self, path: str):
        import tiktoken

        self.library = _library(path)
        ranks = _ranks(path)
        self.merges = tiktoken.Encoding(
            "bytes", pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.whole = pa.array(self._proven(ranks), pa.large_string())

    def _proven(self, ranks: dict[bytes, int]) -> list[str]:
        """Vocabulary strings of a space and plain characters that the library encodes as one token."""
        strings = []
        for token in ranks:
            try:
                text = token.decode()
            except UnicodeDecodeError:
                continue
            if len(text) > 1 and text[0] == " " and " " not in text[1:]:
                strings.append(text)
        found = self.library.encode_batch_fast(strings, add_special_tokens=False)
        return [text for text, x in zip(strings, found) if len(x.ids) == 1]

    def _distinct(self, pieces: pa.Array) -> np.ndarray:
        """The token count of each piece; a piece starts with its one space."""
        counts = np.ones(len(pieces), dtype=np.int64)
        rest = ~np.asarray(pc.is_in(pieces, self.whole))
        open_pieces = pieces.filter(pa.array(rest))
        plain = np.asarray(pc.and_not(pc.match_substring_regex(open_pieces, f"^ {_PLAIN}({_PLAIN}|\\n)*$"), pc.match_substring(open_pieces, "<|")))
        plain &= ~np.asarray(pc.ends_with(open_pieces, "\n"))
        merged = open_pieces.filter(pa.array(plain))
        own = np.empty(len(open_pieces), dtype=np.int64)
        if len(merged):
            ids = np.asarray(self.merges.encode_to_numpy("".join(merged.to_pylist())))
            own[plain] = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
        own[~plain] = [len(x.ids) for x in self.library.encode_batch_fast(open_pieces.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        counts[rest] = own
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """The token count of each text; null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        # a space after white space belongs to a longer run, which the library has to see whole
        runs = np.asarray(pc.match_substring_regex(texts, f"{_SPACES} | $"))
        out = np.zeros(len(texts), dtype=np.int64)
        out[runs] = [len(x.ids) for x in self.library.encode_batch_fast(texts.filter(pa.array(runs)).to_pylist(), add_special_tokens=False)]
        parts = pc.split_pattern(texts.filter(pa.array(~runs)), " ")
        if not len(parts):
            return out
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        flat = parts.flatten()
        first = np.zeros(len(flat), dtype=bool)
        first[offsets[:-1]] = True
        counts = np.empty(len(flat), dtype=np.int64)
        heads = flat.filter(pa.array(first)).dictionary_encode()
        made = self.library.encode_batch_fast(heads.dictionary.to_pylist(), add_special_tokens=False)
        counts[first] = np.array([len(x.ids) for x in made], dtype=np.int64)[heads.indices.to_numpy()]
        words = flat.filter(pa.array(~first)).dictionary_encode()
        if len(words):
            counts[~first] = self._distinct(pc.binary_join_element_wise(_EMPTY, words.dictionary, _SPACE))[words.indices.to_numpy()]
        out[~runs] = np.add.reduceat(counts, offsets[:-1])
        return out


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each row's whole text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every
    executor has. Counts are those of the tokenizer library without added
    special tokens; a special string inside a text is one token. Null and empty
    texts have none. ``over_limit`` tells whether there are more than ``limit``.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", BATCH_BYTES):
                n = token_counter(tokenizer).count(part["text"])
                size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], size, pa.array(n), pa.array(n > limit)],
                                                 names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
