"""Personal data in texts: exact patterns, plus spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers
have exact patterns, and every match stays. Other spans that look like one of
them (a phone number without its plus sign or any separators, a card number with a typing error, an
address with a spelled-out sign) are only candidates. Three labelers vote on each:
a format pattern, a gazetteer, and the words before it. Expectation-maximisation
estimates from their agreement over the whole corpus how reliable each labeler
is; the resulting probabilities train a logistic span classifier on the votes and
the span's shape, which decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.shingles import text_slices
from sensorgrid.session import shared_dir, ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# The runs of digits are possessive or start at their first digit, which finds the same matches in linear time.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE = re.compile(r"(?<![\w+])(?:\([0-9]{2,4}\) ?)?(?:[0-9]{2,}(?:[ .-][0-9]{2,})+|[0-9]{5,19})(?![\w])|(?<![\w.%+-])[\w.%+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{2,63})+")
_PHONE_FORMAT = re.compile(r"\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{3}[ .-][0-9]{4}")
_CARD_FORMAT = re.compile(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}")
# Written like numbers of any other sort, so the format has no vote.
_PLAIN_FORMAT = re.compile(r"[0-9]+|[0-9]{4}[ .-][0-9]{4}")
_CONTEXT = {
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|telefon|anruf|teléfono|llame|téléphone|appelez)\b\W*$", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|karte|kreditkarte|tarjeta|carte)\b\W*$", re.I),
    "email": re.compile(r"\b(?:mail|e-mail|email|contact|write|kontakt|correo|contacto|courriel)\b\W*$", re.I),
}
# First digits of payment cards by network, area codes set aside for toll-free and invented numbers, and common mail hosts.
_CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
_PHONE_PARTS = ("800", "888", "877", "555")
_MAIL_HOSTS = ("gmail", "outlook", "hotmail", "yahoo", "icloud", "proton", "example")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """The exact patterns' matches: (kind, start, end) by kind and start, leftmost and without overlap within a kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() < 38 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str, base: list[Span]) -> list[tuple[Span, tuple[int, ...]]]:
    """Other spans that may be personal data, each with its votes (format, gazetteer, context: 1, 0 or -1) and shape."""
    taken = sorted((start, end) for _, start, end in base)
    found, k = [], 0
    for m in _LOOSE.finditer(text):
        start, end = m.span()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] < end:
            continue
        digits, before = _digits(m[0]), text[max(0, start - 24) : start]
        if "at" in m[0]:
            kind, shape, known = "email", True, any(host in m[0].lower() for host in _MAIL_HOSTS)
        elif 13 <= len(digits) <= 19:
            kind, shape, known = "card", bool(_CARD_FORMAT.fullmatch(m[0])), digits.startswith(_CARD_STARTS)
        elif 7 <= len(digits) <= 12:
            kind, shape, known = "phone", bool(_PHONE_FORMAT.fullmatch(m[0])), any(part in digits[:7] for part in _PHONE_PARTS)
        else:
            continue
        context = 1 if _CONTEXT[kind].search(before) else -1 if any(c.search(before) for c in _CONTEXT.values()) else 0
        form = 1 if shape else 0 if _PLAIN_FORMAT.fullmatch(m[0]) else -1
        found.append(((kind, start, end), (form, 1 if known else -1, context, KINDS.index(kind), min(len(re.split(r"[ .-]", m[0])), 6))))
    return found


@dataclass
class SpanClassifier:
    weights: np.ndarray

    @staticmethod
    def features(votes: np.ndarray) -> np.ndarray:
        kinds = votes[:, 3][:, None] == np.arange(len(KINDS))
        return np.column_stack([votes[:, :3], votes[:, 4] - 3, kinds, np.ones(len(votes))]).astype(float)

    def accepts(self, votes: np.ndarray) -> np.ndarray:
        return self.features(votes) @ self.weights > 0 if len(votes) else np.zeros(0, dtype=bool)


def fit(votes: np.ndarray, counts: np.ndarray) -> SpanClassifier:
    """From distinct rows of votes and shape with their counts: labeler reliabilities first, then the classifier."""
    if not len(votes):
        return SpanClassifier(np.append(np.zeros(8), -1.0))
    # accuracy of each labeler where it votes, and the share of true spans; each starts better than chance
    right, share = np.full(3, 0.8), 0.3
    marks = votes[:, :3]
    for _ in range(100):
        odds = np.log(share / (1 - share)) + marks @ np.log(right / (1 - right))
        true = 1 / (1 + np.exp(-odds))
        agree = np.where(marks > 0, true[:, None], np.where(marks < 0, 1 - true[:, None], 0)) * counts[:, None]
        right = np.clip((agree.sum(axis=0) + 8) / (((marks != 0) * counts[:, None]).sum(axis=0) + 10), 0.55, 0.98)
        share = float(np.clip((true @ counts + 3) / (counts.sum() + 10), 0.01, 0.6))
    x, w = SpanClassifier.features(votes), np.zeros(9)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = np.eye(9)
        w = w + np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + pull, x.T @ (counts * (true - p)) - w)
    return SpanClassifier(w)


def _marked(part: pa.RecordBatch) -> np.ndarray:
    """Texts that can hold any span: the others have neither two digits nor an address sign."""
    return np.asarray(pc.fill_null(pc.match_substring_regex(part["text"], r"@|[0-9][ .()-]*[0-9]|[\[(]at[\])]"), False))


def train(docs: DataFrame) -> SpanClassifier:
    """The span classifier of a corpus. Votes are counted over all of it; their few distinct rows come to the driver."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].filter(pa.array(_marked(batch)))
            found = [list(votes) for text in texts.to_pylist() for _, votes in candidates(text, base_spans(text))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["votes"])

    rows = docs.select("text").mapInArrow(run, "votes array<int>").groupBy("votes").count().collect()
    rows.sort(key=lambda row: row.votes)
    return fit(np.array([row.votes for row in rows], dtype=int).reshape(len(rows), 5), np.array([row["count"] for row in rows], dtype=float))


def find(docs: DataFrame, model: SpanClassifier, redact: bool = False) -> DataFrame:
    """``docs`` plus ``base`` and ``found``: arrays of (kind, start, end) in code points, by kind and start.

    ``base`` has the exact patterns' matches, ``found`` those and the spans that
    the classifier accepts. With ``redact``, each found span in ``text`` is replaced
    by its kind in angle brackets. A null text has no spans and stays null.
    """
    ship_package(docs.sparkSession)
    span = "array<struct<kind: string, start: int, end: int>>"
    names = [c for c in docs.columns if c not in ("base", "found")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            for part in text_slices(batch, "text"):
                base, every = [[]] * part.num_rows, [[]] * part.num_rows
                texts = part["text"].to_pylist() if redact else None
                for k in np.flatnonzero(_marked(part)).tolist():
                    text = part["text"][k].as_py()
                    own = base_spans(text)
                    more = candidates(text, own)
                    good = model.accepts(np.array([votes for _, votes in more]).reshape(len(more), 5))
                    spans = sorted([*own, *(s for (s, _), ok in zip(more, good) if ok)], key=lambda s: (KINDS.index(s[0]), s[1]))
                    base[k], every[k] = rows(own), rows(spans)
                    if redact and spans:
                        texts[k] = _redacted(text, spans)
                columns = {c: part[c] for c in names} | ({"text": pa.array(texts, part["text"].type)} if redact else {})
                yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(base, kind), pa.array(every, kind)], names=[*names, "base", "found"])

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes if c in names)
    return docs.select(*(F.col(f"`{c}`") for c in names)).mapInArrow(run, f"{schema}, base {span}, found {span}")


def _redacted(text: str, spans: list[Span]) -> str:
    """Overlapping spans become one, named after the first."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
