"""Find personal data: exact patterns, and a character tagger for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards (by check digit) and
international phone numbers. A bidirectional LSTM with CRF transitions learns from
these spans in their surroundings and adds spans that break a pattern, such as a
card number with a mistyped digit. Pattern spans always stay; added ones never
overlap them.

Every kind contains a digit or an at sign, so only the stretches around such
characters can hold a span. A stretch is read in overlapping windows; where windows
overlap, their scores are averaged, trusting the middle of a window over its ends,
and one path is decoded over the whole stretch.

Scale: a map over documents. The tagger is fitted by one task on windows from at
most ``max_texts`` texts, drawn by hash; its few thousand weights travel with the
function.

Defined cases: null and empty texts have no spans; offsets count code points, end
exclusive; repeated rows get equal results; without texts to learn from, only
patterns are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.columns import bounded_sample
from deskpulse.llm.tagger import Weights, best_path, emissions, train

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile("[0-9@]")

WINDOW, STRIDE, CONTEXT = 64, 32, 24
# Character classes: digits, small and capital letters, other alphabets, any rest, and these one by one.
_OWN = " \n\t.,:;@+-_()%=#/\"'|*$&"
CLASSES = 5 + len(_OWN)
_CLASS = np.full(128, 4, np.uint8)
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91] = 0, 1, 2
_CLASS[[ord(c) for c in _OWN]] = np.arange(5, CLASSES)
# Tag 0 is outside; 1 + 2k begins kind k and 2 + 2k continues it.
TAGS = 1 + 2 * len(KINDS)
ALLOWED = np.array([[b == 0 or b % 2 == 1 or a in (b - 1, b) for b in range(TAGS)] for a in range(TAGS)])
# Fewest digits that a span of the kind can have.
_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            last = m.end()


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Accepted spans, and look-alikes that fail a check (too long, wrong check digit)."""
    good: list[Span] = []
    bad: list[Span] = []
    if not _TELLING.search(text):
        return good, bad
    good += [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        fine = all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))
        (good if fine else bad).append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() <= 40 else ""
        (good if 14 <= len(digits) <= 19 and passes_luhn(digits) else bad).append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        (good if 10 <= len(_digits(m[0])) <= 15 else bad).append((*m.span(), "phone"))
    good.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return good, bad


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text within ``CONTEXT`` characters of a digit or at sign."""
    out: list[list[int]] = []
    for m in _TELLING.finditer(text):
        a, b = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if out and a <= out[-1][1]:
            out[-1][1] = b
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, _CLASS[np.minimum(codes, 127)], 3).astype(np.uint8)


def _window_starts(length: int) -> list[int]:
    return [*range(0, max(1, length - WINDOW), STRIDE), max(0, length - WINDOW)] if length > WINDOW else [0]


def _padded(classes: np.ndarray, start: int) -> np.ndarray:
    """A window, filled up with blanks."""
    part = classes[start : start + WINDOW]
    return np.pad(part, (0, WINDOW - len(part)), constant_values=5)


def training_windows(text: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Windows and their tags; those that touch a failed look-alike prove nothing and are left out."""
    good, bad = pattern_spans(text)
    tags = np.zeros(len(text), np.uint8)
    for a, b, kind in reversed(good):
        tags[a], tags[a + 1 : b] = 1 + 2 * KINDS.index(kind), 2 + 2 * KINDS.index(kind)
    unsure = np.zeros(len(text), bool)
    for a, b, kind in bad:
        unsure[a:b] = len(_digits(text[a:b])) >= _DIGITS[kind] and not tags[a:b].any()
    chars, wanted = [], []
    for a, b in stretches(text):
        classes = character_classes(text[a:b])
        for s in _window_starts(b - a):
            if not unsure[a + s : min(b, a + s + WINDOW)].any():
                chars.append(_padded(classes, s))
                wanted.append(np.pad(tags[a:b][s : s + WINDOW], (0, max(0, WINDOW - (b - a - s)))))
    return chars, wanted


def fit_tagger(docs: DataFrame, max_texts: int = 20_000, max_windows: int = 40, steps: int = 300) -> Weights | None:
    """Fit on pattern spans in at most ``max_texts`` texts, with at most ``max_windows`` evenly spread windows of each."""
    known = docs.select("text", F.xxhash64("text").alias("_hash"))
    names = bounded_sample(known.select("_hash").distinct(), max_texts, "_hash")
    drawn = known.where(F.col("text").rlike("[0-9@]")).join(F.broadcast(names), "_hash")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, text in zip(batch["_hash"], batch["text"], strict=True):
                chars, tags = training_windows(text)
                rows += [(name, i, chars[i].tobytes(), tags[i].tobytes()) for i in range(0, len(chars), 1 + len(chars) // max_windows)]
            yield pd.DataFrame(rows, columns=["name", "at", "chars", "tags"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted((r for b in batches for r in b.itertuples(index=False, name=None)), key=lambda r: r[:2])
        if rows:
            chars, tags = (np.frombuffer(b"".join(r[i] for r in rows), np.uint8).reshape(-1, WINDOW) for i in (2, 3))
            w = train(chars, tags.astype(np.int64), CLASSES, ALLOWED, steps=steps)
            numbers, shapes = [p.ravel().tolist() for p in w.each()], [list(p.shape) for p in w.each()]
            yield pd.DataFrame({"part": range(len(shapes)), "numbers": numbers, "shape": shapes})

    windows = drawn.select("_hash", "text").mapInPandas(cut, "name long, at int, chars binary, tags binary").dropDuplicates(["name", "at"])
    rows = windows.repartition(1).mapInPandas(fit, "part int, numbers array<double>, shape array<int>").collect()
    parts = [np.array(r["numbers"]).reshape(r["shape"]) for r in sorted(rows, key=lambda r: r["part"])]
    return Weights(*parts) if parts else None


def tagged_spans(texts: list[str], model: Weights) -> list[list[Span]]:
    """Spans that the tagger sees in each text."""
    where = [(i, a, b) for i, t in enumerate(texts) for a, b in stretches(t)]
    out: list[list[Span]] = [[] for _ in texts]
    trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(float)[:, None]
    classes = [character_classes(texts[i][a:b]) for i, a, b in where]
    windows = [(n, s) for n, c in enumerate(classes) for s in _window_starts(len(c))]
    sums = [np.zeros((len(c), TAGS)) for c in classes]
    weights = [np.zeros((len(c), 1)) for c in classes]
    for at in range(0, len(windows), 1024):
        some = windows[at : at + 1024]
        scores = emissions(model, np.array([_padded(classes[n], s) for n, s in some]))
        for (n, s), score in zip(some, scores, strict=True):
            size = min(WINDOW, len(classes[n]) - s)
            sums[n][s : s + size] += (score * trust)[:size]
            weights[n][s : s + size] += trust[:size]
    for (i, a, _), total, weight in zip(where, sums, weights, strict=True):
        path = best_path(total / weight, model.move)
        starts = np.flatnonzero(path % 2 == 1)
        for s in starts:
            e = s + 1
            while e < len(path) and path[e] == path[s] + 1:
                e += 1
            kind = KINDS[(path[s] - 1) // 2]
            held = texts[i][a + s : a + e]
            if len(_digits(held)) >= _DIGITS[kind] and ("@" in held or kind != "email"):
                out[i].append((int(a + s), int(a + e), kind))
    return out


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("kind", T.StringType()),
            T.StructField("pattern", T.BooleanType()),
        ]
    )
)


def personal_spans(text: Column, model: Weights | None) -> Column:
    """Array of (``start``, ``end``, ``kind``, ``pattern``), ordered by start, then kind;
    ``pattern`` is false for spans that only the tagger found."""

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found: list[list] = [[] for _ in texts]
            telling = [(i, t) for i, t in enumerate(texts) if t is not None and _TELLING.search(t)]
            base = [pattern_spans(t)[0] for _, t in telling]
            added = tagged_spans([t for _, t in telling], model) if model else [[] for _ in telling]
            for (i, _), good, more in zip(telling, base, added, strict=True):
                taken = np.array([s[:2] for s in good]).reshape(-1, 2)
                new = [s for s in more if not ((taken[:, 0] < s[1]) & (taken[:, 1] > s[0])).any()]
                spans = [(*s, True) for s in good] + [(*s, False) for s in new]
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                found[i] = [dict(zip(("start", "end", "kind", "pattern"), s, strict=True)) for s in spans]
            yield pd.Series(found)

    return find(text)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets."""
    out, at = [], 0
    for a, b, kind in sorted(spans):
        if a >= at:
            out += [text[at:a], f"[{kind}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])
