"""Allow and block lists for URLs, held in a cascade of Bloom filters.

A rule is a host and the start of a path, like ``example.com/en/``. It fits the
host, its subdomains and every path that starts that way; the longest rule that
fits decides. Each URL has a few candidate keys, one for every suffix of its
host and every path length that rules have.

A plain Bloom filter would take some unlisted keys for listed ones. Here level 0
holds the listed keys, level 1 the unlisted keys of the corpus that pass level
0, level 2 the listed keys that pass level 1, and so on until none is left. As
the levels were built over every key of the corpus, the first level that a key
fails tells exactly whether it is listed, and no join is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.session import ship_package

BITS_PER_KEY, PROBES = 12, 8


def _positions(key: str, level: int, bits: int) -> list[int]:
    import xxhash

    h = xxhash.xxh3_128_intdigest(key.encode(), seed=level)
    one, step = h & 0xFFFFFFFFFFFFFFFF, (h >> 64) | 1
    return [(one + k * step) % bits for k in range(PROBES)]


@dataclass
class Bloom:
    """One level: a bit set sized by the keys it holds."""

    level: int
    bits: np.ndarray

    @staticmethod
    def of(keys: list[str], level: int) -> Bloom:
        bits = np.zeros(max(64, BITS_PER_KEY * len(keys)), dtype=bool)
        for key in keys:
            bits[_positions(key, level, len(bits))] = True
        return Bloom(level, bits)

    def has(self, key: str) -> bool:
        return bool(self.bits[_positions(key, self.level, len(self.bits))].all())


def listed(key: str, cascade: list[Bloom]) -> bool:
    """Whether the key is one of those the cascade was built for; exact for every key of its corpus."""
    for level, bloom in enumerate(cascade):
        if not bloom.has(key):
            return level % 2 == 1
    return len(cascade) % 2 == 1


def candidate_keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """Keys of all rules that could fit, longest first; of equally long ones the longer host comes first."""
    hosts, at = ([host] if host else []), host.find(".")
    while at >= 0:
        hosts.append(host[at + 1 :])
        at = host.find(".", at + 1)
    keys = [(len(h) + n, len(h), h + path[:n]) for h in hosts if h for n in lengths if len(path) >= n]
    return [key for _, _, key in sorted(keys, reverse=True)]


def _split(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host.lower(), slash + path


def build_cascade(keys: DataFrame, rules: list[str]) -> list[Bloom]:
    """A cascade for ``rules`` over the complete key universe ``keys`` (one string column, ``key``).

    False positives shrink by a fixed factor with each level. The first ones are
    counted against the filter's size before they come to the driver: at most
    one key for each two listed ones is expected, as the first level grows until
    that holds.
    """
    wanted = frozenset(rules)
    first = Bloom.of(list(wanted), 0)
    while True:
        passed = keys.mapInArrow(_passing(first, wanted), "key string").distinct()
        if passed.limit(64 + len(wanted)).count() < 64 + len(wanted):
            break
        # too many pass: the universe is far larger than the list, so level 0 gets twice the bits
        bits = np.zeros(2 * len(first.bits), dtype=bool)
        for key in wanted:
            bits[_positions(key, 0, len(bits))] = True
        first = Bloom(0, bits)
    cascade, hold, other = [first], [row.key for row in passed.collect()], list(wanted)
    while hold:
        bloom = Bloom.of(hold, len(cascade))
        cascade.append(bloom)
        hold, other = [key for key in other if bloom.has(key)], hold
    return cascade


def _passing(bloom: Bloom, wanted: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {key for key in batch["key"].to_pylist() if key not in wanted and bloom.has(key)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], names=["key"])
    return run


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url; other columns are ignored).

    ``rules`` maps a rule to ``allow`` or ``block``. The host runs from the first
    ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path from
    there to ``?``, ``#`` or the end. A null url, or one without ``://``, has an
    empty host and path. Where no rule fits, ``rule`` is null and the verdict is
    ``default``.
    """
    ship_package(pages.sparkSession)
    verdicts = {"".join(_split(rule)): verdict for rule, verdict in rules.items()}
    lengths = sorted({len(_split(rule)[1]) for rule in rules})
    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = (pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
             .select("page_id", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), capitals, capitals.lower()).alias("host"),
                     F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path")))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {key for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist()) for key in candidate_keys(host, path, lengths)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], names=["key"])

    universe = parts.select("host", "path").mapInArrow(keys_of, "key string")
    cascades = {verdict: build_cascade(universe, [rule for rule, v in verdicts.items() if v == verdict]) for verdict in sorted(set(verdicts.values()))}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [next(((key, verdict) for key in candidate_keys(host, path, lengths) for verdict, cascade in cascades.items() if listed(key, cascade)), (None, default))
                     for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["host"], batch["path"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    return parts.mapInArrow(judge, f"page_id {dict(pages.dtypes)['page_id']}, host string, path string, rule string, verdict string")
