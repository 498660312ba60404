"""Manifests, spelling variants and the language model against plain Python, on small made-up rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorgrid.llm import language_model, manifest, spelling
from sensorgrid.llm.elias_fano import Ascending, encode
from sensorgrid.session import scratch_path

DOCS = "doc_id long, source string, lang string, n_chars int, text string, path string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """The root, and for each leaf its siblings from the bottom up."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for k, place in enumerate(at):
            proofs[k] += [x for j, x in enumerate(runs[place // 3]) if j != place % 3]
            at[k] = place // 3
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 6])
def test_manifest_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # with one level, trees have many tiers of segments
    monkeypatch.setattr(manifest, "WIDTH", 3**levels)
    rows = [(k, ("é", "b", None, "")[k % 7 % 4], "x" if k % 3 else None, k, None if k % 11 == 0 else f"é {k}\n", "clash") for k in range(61)]
    rows += [rows[5], rows[5], (None, "b", None, None, "", "clash")]
    folder = scratch_path(spark, "manifest")
    manifest.write_manifest(spark.createDataFrame(rows, DOCS), folder)
    found = manifest.proofs(spark, folder)
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf(r) for r in by_source[s]]) for s in sources]
    root, above = plain_tree([top for top, _ in trees])
    want = Counter((r[0], leaf(r), top, root, sha("".join(own + up))) for s, (top, proofs), up in zip(sources, trees, above) for r, own in zip(by_source[s], proofs))
    checked = found.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")), manifest.folded(F.col("path"), F.col("leaf")).alias("up"), manifest.folded(F.col("path"), F.lit("0")).alias("off")).collect()
    assert Counter(tuple(r[:5]) for r in checked) == want
    assert all(r.up == root and r.off != root for r in checked)
    assert manifest.proofs(spark, folder, F.col("doc_id") == 7).count() == 1


def test_manifest_of_nothing(spark):
    folder = scratch_path(spark, "manifest")
    manifest.write_manifest(spark.createDataFrame([], DOCS), folder)
    assert manifest.proofs(spark, folder).collect() == []


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 20)
    rng = np.random.default_rng(0)
    counts = Counter()
    for _ in range(60):  # made-up words, each with slips that are rarer
        word = "".join(rng.choice(list("aenstzÉé×"), rng.integers(7, 12)))
        counts[word] += 200
        for k in range(3):
            counts[word[:k] + "n" + word[k + 1 :]] += 15
            counts[word[:k] + word[k + 1 :]] += 2
            counts["e" + word[: k + 6]] += 1
    counts |= {"kkkkkaaa": 2, "kkkkkaab": 25, "kkkkkabb": 260}  # each is a slip of the next
    counts["z" * 300] += 2
    counts["z" * 150 + "y" + "z" * 150] += 30
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "short 1234567 ab-cd", "ABCDEFG abcdefg"]
    got = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")).collect()}
    words = Counter("".join(c.lower() if c < "\x80" else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}

    def apart(a, b):
        a, b = sorted((a, b), key=len)
        cut = [b[:k] + b[k + 1 :] for k in range(len(b))]
        return a != b and (a in cut or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)

    near = {w: [v for v in words if apart(w, v)] for w in words}
    form = {w: min((v for v in near[w] if words[v] >= 10 * n), key=lambda v: (-words[v], v), default=None) for w, n in words.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert any(form[w] and form[form[w]] for w in words)
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_ascending_numbers_are_found_in_place():
    rng = np.random.default_rng(0)
    for n, top in ((0, 1), (1, 1), (9, 3), (1000, 700), (1000, 1 << 40), (777, (1 << 63) - 1)):
        values = np.sort(rng.integers(0, top, n))
        asked = np.concatenate([values, values + 1, rng.integers(0, top, 300), [0, top]])
        sequence = Ascending(encode(values))
        place, equal = sequence.successor(asked)
        assert (sequence.at(np.arange(n)) == values).all()
        assert (place == np.searchsorted(values, asked)).all() and (equal == np.isin(asked, values)).all()


@pytest.mark.parametrize("shard_tokens", [4_000_000, 2_000])
def test_log_probabilities_equal_counting(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)  # small shards make common words
    rng = np.random.default_rng(0)
    texts = [" ".join(f"W{k}" for k in rng.zipf(1.5, 80) % 500) for _ in range(150)] + ["", None, " \n", "new words only", "w1\x0bW1 w1 w 1", "w1 " * 20_000]
    docs = spark.createDataFrame([(k, t, 0.0) for k, t in enumerate(texts)] + [(None, "w1", 0.0)], "doc_id long, text string, score double").checkpoint()
    folder = scratch_path(spark, "model")
    totals = language_model.train(docs.where("doc_id % 3 > 0"), folder)
    got = {r.doc_id: r for r in language_model.log_probabilities(docs, folder, totals).collect()}
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "</end>"] for t in texts]
    known = [s for k, s in enumerate(split) if k % 3]
    single, pairs = Counter(w for s in known for w in s), Counter(p for s in known for p in zip(["<start>", *s], s))
    tokens = sum(single.values())
    before = single | {"<start>": len(known)}
    frequency = lambda w: (single[w] + 0.1) / (tokens + 0.1 * (len(single) + 1))
    assert len(got) == len(texts) + 1 and got[None].n_tokens == 2 and totals.tokens == tokens
    for k, s in enumerate(split):
        score = sum(math.log10((pairs[a, b] + 100 * frequency(b)) / (before.get(a, 0) + 100)) for a, b in zip(["<start>", *s], s))
        assert (got[k].n_tokens, got[k].n_known) == (len(s), sum(single[w] > 0 for w in s))
        assert got[k].base_score == pytest.approx(sum(math.log10(frequency(w)) for w in s), rel=1e-9)
        assert got[k].score == pytest.approx(score, abs=0.0003 * len(s))


def test_language_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    folder = scratch_path(spark, "model")
    totals = language_model.train(docs.limit(0), folder)
    row = language_model.log_probabilities(docs, folder, totals).first()
    assert (row.n_tokens, row.n_known, row.base_score, totals.tokens) == (3, 0, 0.0, 0)
    assert language_model.log_probabilities(docs.limit(0), folder, totals).count() == 0
