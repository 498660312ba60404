"""Corpus operators against brute force, the tokenizer library, or held-out labels, on small made-up rows."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from sensorgrid.llm import language_id, mixing, personal_data, toxicity
from sensorgrid.llm.fingerprints import as_text, containment, from_text, likeness, merge, sketches
from sensorgrid.llm.mixing import mix
from sensorgrid.llm.near_duplicates import near_duplicates
from sensorgrid.llm.near_vectors import near_vectors
from sensorgrid.llm.packing import best_fit, pack, token_pieces
from sensorgrid.llm.tokens import token_counter, token_counts, word_tokenizer
from sensorgrid.llm.url_filter import judge_urls
from pyspark.sql import functions as F

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made up to be awkward: white space runs, special strings, scripts, case rules and combining marks.
ODD_TEXTS = ["", None, " ", "a", " a  b ", "x\n\n y \n", "<|endoftext|> hi<|endoftext|>", "it's I'M ÉTÉ İst J̌", "日本語 テキスト", "tab\there 12,5!!", "\x00 a", "word " * 3000]


def words(seed, n):
    rng = np.random.default_rng(seed)
    return [f"w{k}" for k in rng.integers(0, 5000, n)]


def test_token_ids_and_counts_equal_the_library():
    words_of, counts_of = word_tokenizer(f"{TOKENIZERS}/word_bpe_49k.json"), token_counter(f"{TOKENIZERS}/byte_bpe_50k.json")
    texts = pa.array(ODD_TEXTS)
    ids, bounds = words_of.encode(texts)
    for k, text in enumerate(ODD_TEXTS):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == words_of.library.encode(text or "", add_special_tokens=False).ids
    assert counts_of.count(texts).tolist() == [len(counts_of.library.encode(t or "", add_special_tokens=False).ids) for t in ODD_TEXTS]


def test_packing_keeps_every_token_once(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string, length string")
    rows = pack(token_pieces(docs, f"{TOKENIZERS}/word_bpe_49k.json", 2, 64), 64).toPandas()
    library = word_tokenizer(f"{TOKENIZERS}/word_bpe_49k.json").library
    for k, text in enumerate(ODD_TEXTS):
        own = rows[rows.doc_id == k].sort_values("start")
        got = np.concatenate([np.frombuffer(ids, "<u4") for ids in own.ids]).tolist()
        assert got == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and window.length.sum() <= 64
    assert token_counts(docs.limit(0), f"{TOKENIZERS}/byte_bpe_50k.json", 5).count() == 0


def test_best_fit_takes_the_tightest_window():
    places, offsets = best_fit(np.array([7, 6, 4, 3, 3, 1]), 10)
    assert places.tolist() == [0, 1, 1, 0, 2, 2] and offsets.tolist() == [0, 0, 6, 7, 0, 3]


def test_near_duplicates_equal_brute_force(spark):
    texts = [" ".join(words(k, 60)) for k in range(30)]
    for k in range(30):  # copies with one to four changed words
        copy = texts[k].split()
        for at in range(1 + k % 4):
            copy[at * 15] = "changed"
        texts += [" ".join(copy), texts[k].upper()]
    texts += ["", None, "one two", "one  two", "ONE"]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 4, 80).collect()}
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:  # labels sink to the smallest id that links reach
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in range(len(texts))):
            break
    assert all(got[k] == (len(sets[k]), root[k], root[k] == k) for k in range(len(texts)))
    assert got[None][1:] == (None, True)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_keep_the_links_of_all_texts_of_one_id(spark):
    one, two, three, four = (" ".join(words(k, 60)) for k in range(4))
    rows = [(1, one), (1, two), (2, one + " more"), (3, two + " more"), (4, three), (5, four), (6, three), (6, four), (6, four), (7, "alone")]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7}


def test_near_duplicates_meet_in_buckets_headed_by_excerpts(spark):
    passage, rng = [f"p{k}" for k in range(60)], np.random.default_rng(0)
    excerpts = [" ".join(rng.permutation(passage)[:18]) for _ in range(5000)]
    pages = [" ".join([*passage, *(f"{own}{k}" for k in range(6))]) for own in "ab"]  # 60 of 72 words are in both
    docs = spark.createDataFrame([*enumerate(excerpts + pages)], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs, 1).where("doc_id >= 5000").collect()] == [5000, 5000]


def test_fingerprints_merge_and_estimate_containment():
    page, rest = " ".join(words(1, 2000)), " ".join(words(2, 20000))
    part, whole, other, short, empty = sketches(pa.array([page, page + " " + rest, rest, "a b", None]))
    assert containment(part, whole) == 1.0 and likeness(part, whole) == pytest.approx(1996 / 21996, abs=0.03)
    assert set(merge(part, other)) <= set(whole) and likeness(whole, merge(part, other)) > 0.99
    assert len(short) == 1 and len(empty) == 0 and likeness(empty, empty) == 1.0 and likeness(short, empty) == 0.0
    assert (from_text(as_text(part)) == part).all()


def test_fingerprints_of_short_texts_are_alike():
    texts = [" ".join(words(k, 15)) for k in range(300)]
    found = sketches(pa.array(texts + [text[: text.rindex(" ")] + " other" for text in texts]))
    near = [likeness(a, b) for a, b in zip(found[:300], found[300:])]
    assert np.mean(near) == pytest.approx(10 / 12, abs=0.03) and np.mean(np.array(near) == 0) < 0.01


def test_longest_url_rule_wins(spark):
    rules = {"com/": "allow", "bad.com/x/": "block", "ok.bad.com/x/": "allow"}
    urls = ["http://Bad.com/x/1", "http://a.bad.com/x/?q", "http://ok.bad.com/x/y#z", "http://notbad.com/x/", "http://bad.com", "bad.com/x/", None, "http://b.org/x/"]
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [("bad.com/x/", "block"), ("bad.com/x/", "block"), ("ok.bad.com/x/", "allow"), ("com/", "allow")] + [(None, "allow")] * 4


def test_mix_hits_capped_targets(spark):
    rows = [(k, s, 10 + k % 7) for k, s in enumerate(["big"] * 600 + ["small"] * 40 + [None] * 200)] + [(900, "big", 0)]
    weights = spark.createDataFrame([("big", 1.0), ("small", 8.0), (None, 1.0)], "source string, weight double")
    got = mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), weights).toPandas()
    assert len(got) == len(rows) and got.times.max() <= 3
    total, sizes = got["size"].sum(), got.groupby("source", dropna=False)["size"].sum()
    taken = (got.times * got["size"]).groupby(got.source, dropna=False).sum()
    assert taken["small"] == 3 * sizes["small"]
    assert abs(taken["big"] - (total - 3 * sizes["small"]) / 2) < 17 and abs(taken.sum() - total) < 34


def test_mix_narrows_large_sources_and_keeps_to_the_cap(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 40)
    sizes = np.random.default_rng(3).integers(0, 50, 4000).tolist()
    rows = [(k, "big" if k % 8 else "small", size, "kept", "gone") for k, size in enumerate(sizes)]
    rows += [(4001, "wordless", 0, "kept", "gone"), (None, "big", 5, "kept", "gone"), (None, "big", 5, "kept", "gone"), (7, "big", sizes[7], "kept", "gone")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, key string, target string")
    weights = spark.createDataFrame([("big", 3.0), ("small", 7.0), ("wordless", 1.0)], "source string, weight double")
    got = mix(docs, weights).toPandas()
    assert len(got) == len(rows) and set(got["key"]) == {"kept"}
    small, big = (got[got.source == s] for s in ("small", "big"))
    assert (small.times == 3).all() and 0 < (big.times == 1).mean() < 1
    assert 0 <= big.target.iloc[0] - (big.times * big["size"]).sum() < 50
    assert got[got.source == "wordless"].times.tolist() == [1]
    assert got[got.doc_id.isna()].times.nunique() == 1 and got[got.doc_id == 7].times.nunique() == 1
    assert mix(docs.limit(0), weights).count() == 0


def test_languages_and_toxicity_on_held_out_rows(spark):
    # Two made-up languages, and one made-up insult.
    text = lambda k: " ".join(("ka" if k % 2 else "mo") + w + ("tez" if k % 2 else "lin") + (" grumblewort" if k % 5 == 0 and n == 3 else "") for n, w in enumerate(words(k, 30)))
    docs = spark.createDataFrame([(k, text(k), "ab"[k % 2]) for k in range(400)] + [(400, None, None), (401, "12 34", None)], "doc_id long, text string, lang string")
    usable = F.col("doc_id") % 4 != 0
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.train(docs, usable)).collect()}
    assert all(found[k] == "ab"[k % 2] for k in range(0, 400, 4)) and found[400] == found[401] == "und"
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.train(docs, labels, usable)).collect()}
    assert all((scores[k] >= 0.5) == (k % 5 == 0) for k in range(0, 400, 4)) and scores[400] < 0.5
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0), usable)).where("toxicity < 0.5").count() == 402


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((60, 16))
    rows = np.concatenate([base, base[:30] + 0.05 * rng.standard_normal((30, 16)), base[:10]]).tolist()
    short = [[1.0, 2.0, 3.0], [2.0, 4.0, 6.1], [3.0, 2.0, 1.0]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    table = spark.createDataFrame([(k, v, "clash") for k, v in enumerate([*rows, *short, *odd])], "vec_id long, embedding array<double>, key string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    unit = [np.array(v) / np.linalg.norm(v) for v in rows + short]
    linked = np.array([[len(a) == len(b) and a @ b >= 0.95 for b in unit] for a in unit])
    root = np.arange(len(unit))
    for _ in root:
        root = np.array([root[row].min() for row in linked])
    want = {k: (linked[k].sum() - 1, root[k], root[k] == k) for k in range(len(unit))}
    assert got == want | {len(unit) + k: (0, len(unit) + k, True) for k in range(len(odd))}


def test_personal_data_spans(spark):
    # Addresses and numbers are made up for the test.
    text = "é a.b@c.example.com_x@y.org 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 or +1 (017) 555-7713 @ x@y"
    assert [(k, text[a:b]) for k, a, b in personal_data.base_spans(text)] == [
        ("email", "a.b@c.example.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain words"), (5, "9" * 100_000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find(docs, personal_data.train(docs), redact=True).collect()}
    assert "@c.example" not in rows[1].text and "<CARD>" in rows[1].text and rows[4].text == "plain words"
    assert rows[2].text is None and rows[2].base == [] and rows[5].base == []


def test_numbers_without_separators_are_judged(spark):
    # Numbers are made up for the test; the card number fails its checksum.
    private = ["call 5551234567", "phone 5551234", "tel 555-1234", "visa 4111111111111112"]
    other = ["order 20240115", "on 2024-01-15", "part 310098217", "id 7310098217731009"]
    docs = spark.createDataFrame([*enumerate(private + other * 3)], "doc_id long, text string")
    found = personal_data.find(docs, personal_data.train(docs), redact=True).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["call <PHONE>", "phone <PHONE>", "tel <PHONE>", "visa <CARD>", *other * 3]


def test_language_scores_equal_the_kernel_written_out():
    # Two made-up languages; every text is a landmark, so the regression is exact.
    texts = [" ".join(w + "ae"[k % 2] for w in words(k, 12)) for k in range(40)]
    has = language_id.presence(pa.array(texts))
    model = language_id.fit(np.packbits(has, axis=1), ["ab"[k % 2] for k in range(40)], ridge=0.1)
    kernel = np.array([[(x & y).sum() / np.sqrt(x.sum() * y.sum()) for y in has] for x in has])
    side = np.array([1.0 if k % 2 == 0 else -1.0 for k in range(40)])
    want = (kernel @ np.linalg.solve(kernel + 0.1 * np.eye(40), side) + 1) / 2
    assert np.allclose(model.scores(has)[:, 0], np.clip(want, 0, 1), atol=1e-3)
