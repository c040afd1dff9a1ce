"""Personal data in whole texts: spans of fixed forms, and credentials found by weak supervision.

E-mail and IP addresses, card and phone numbers follow fixed rules. Credentials (keys,
tokens, passwords) have no fixed form, so every word-like string with a digit is a
candidate on which several labelers vote: its own form, a list of credential names before
it, the assignment around it, and ordinary uses of numbers. Expectation-maximisation over
the vote patterns of the whole corpus estimates how reliable each labeler is. The labels
that follow train a logistic classifier on the candidates' characters and context, which
decides. The classifier learns from at most ``SAMPLE`` candidates, drawn by hash.

Positions count code points, ends are exclusive. A null text has no spans. Added spans
never overlap fixed ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.stored import stored

KINDS = ("email", "ip", "card", "phone", "credential")
SAMPLE = 20_000
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
STRING = re.compile(r"[0-9][A-Za-z0-9_+/-]*")
INNER = LOCAL - {".", "%"} | {"/", "_"}
#: Names that announce a credential.
NAMES = re.compile(r"(?:pass(?:word|wd|phrase)?|pwd|token|secret|api[_-]?key|access[_-]?key|auth|bearer|credential)\W*$", re.I)
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
YES, NO, NONE = 1, 2, 0
LABELERS = 4


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of e-mail and IP addresses, card and phone numbers."""
    spans, done = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, 0, done := m.end()))
    spans += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, list[int], list[float]]]:
    """``(start, end, votes, features)`` of strings with a digit that no fixed span touches."""
    at = done = 0
    while m := STRING.search(text, at):
        start, end = m.start(), m.end()
        while start > done and text[start - 1] in INNER:
            start -= 1
        at = done = end
        if end - start < 8 or any(s < end and start < e for s, _, e in taken):
            continue
        value, before = text[start:end], text[max(0, start - 24) : start]
        n, digits = len(value), sum(map(str.isdigit, value))
        letters = sum(map(str.isalpha, value))
        named, assigned = bool(NAMES.search(before)), bool(ASSIGNED.search(before))
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
        votes = [
            YES if n >= 16 and letters and changes >= 4 else NO if not letters else NONE,
            YES if named else NONE,
            YES if assigned else NO if before[-1:].isspace() or not before else NONE,
            NO if changes <= 1 else YES if changes >= 6 else NONE,
        ]
        features = [1.0, min(n, 64) / 32, digits / n, letters / n, changes / n, len(set(value)) / n, float(named), float(assigned)]
        yield start, end, votes, features


def reliabilities(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Chance that each vote pattern marks a credential, with labelers' error rates learned from their agreement."""
    chance = np.clip(0.5 + 0.2 * ((patterns == YES).sum(1) - (patterns == NO).sum(1)), 0.05, 0.95)
    for _ in range(steps if len(patterns) else 0):
        weight = np.stack([1 - chance, chance]) * counts
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        log = np.log(prior)[:, None] + np.zeros(len(patterns))
        for labeler in range(patterns.shape[1]):
            share = np.stack([(weight * (patterns[:, labeler] == v)).sum(1) for v in range(3)], 1) + 0.1
            log += np.log(share / share.sum(1, keepdims=True))[:, patterns[:, labeler]]
        chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return chance


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-regularised logistic classifier for labels between 0 and 1, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + 0.1 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fixed, others = [], []
        for text in batch.column("text").to_pylist():
            spans = fixed_spans(text) if text else []
            fixed.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
            others.append([
                {"start": a, "end": b, "pattern": sum(v * 3**i for i, v in enumerate(votes)), "features": x}
                for a, b, votes, x in (candidates(text, spans) if text else ())
            ])
        columns = [pa.array(fixed, pa.list_(SPAN)), pa.array(others, pa.list_(CANDIDATE))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "fixed", "others"])


SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
CANDIDATE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.int32()), ("features", pa.list_(pa.float64()))])
FOUND = (
    "fixed array<struct<start:int,kind:int,end:int>>, "
    "others array<struct<start:int,end:int,pattern:int,features:array<double>>>"
)


def personal_data(documents: DataFrame, redact: bool = False) -> DataFrame:
    """``documents`` with ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_spans`` and ``spans``.

    Spans are written ``kind:start:end``, joined by commas in the order of their starts. With
    ``redact`` the returned ``text`` has each span replaced by its kind in square brackets;
    otherwise ``text`` is not returned.
    """
    documents = documents.drop(*(f"n_{k}" for k in KINDS[:4]), "base_spans", "spans", "fixed", "others")
    rest = [f for f in documents.schema if f.name != "text"]
    passed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    narrow = documents.select(*[f.name for f in rest], "text")
    found = narrow.mapInArrow(_find, f"{passed}, text string, {FOUND}")
    found = stored(found if redact else found.drop("text"), "spans")

    others = found.select(F.explode("others").alias("o")).select("o.*")
    counted = others.groupBy("pattern").count().collect()
    codes = np.array([r.pattern for r in counted], dtype=np.int64)
    votes = np.stack([codes // 3**i % 3 for i in range(LABELERS)], 1)
    chance = dict(zip(codes.tolist(), reliabilities(votes, np.array([r["count"] for r in counted])).tolist()))
    sample = others.select("pattern", "features").orderBy(F.xxhash64("features", "start"), "start").limit(SAMPLE).collect()
    weights = fit(np.array([r.features for r in sample]), np.array([chance[r.pattern] for r in sample])) if sample else None

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, spans, counts, texts = [], [], [], []
            for i, (own, more) in enumerate(zip(batch.column("fixed").to_pylist(), batch.column("others").to_pylist())):
                own = [(s["start"], s["kind"], s["end"]) for s in own]
                full = sorted(own + [(c["start"], 4, c["end"]) for c in more if np.dot(c["features"], weights) > 0])
                fixed.append(_written(own))
                spans.append(_written(full))
                counts.append([sum(k == kind for _, k, _ in own) for kind in range(4)])
                if redact:
                    texts.append(redacted(batch.column("text")[i].as_py(), full))
            columns = {f.name: batch.column(f.name) for f in rest}
            columns |= {f"n_{k}": pa.array([c[i] for c in counts], pa.int64()) for i, k in enumerate(KINDS[:4])}
            columns |= {"base_spans": pa.array(fixed, pa.string()), "spans": pa.array(spans, pa.string())}
            columns |= {"text": pa.array(texts, pa.string())} if redact else {}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = f"{passed}, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string"
    return found.mapInArrow(decide, schema + ", text string" * redact)


def redacted(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """``text`` with every span replaced by its kind; of spans that overlap, the first names the whole stretch."""
    if not spans:
        return text
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
