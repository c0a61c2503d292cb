"""Personal data in texts: exact patterns and a semi-Markov random field.

E-mail and IP addresses, payment cards and international phone numbers have
exact forms.  Secrets, local phone numbers and identity numbers do not; a
semi-Markov conditional random field finds them.  It scores whole candidate spans
(their shape, length, characters and the word before them) and chooses
boundaries and types together by dynamic programming over spans of bounded length.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An e-mail address is a name of these characters, ``@`` and a domain.
NAME_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starts only where a number does, so that a long number is read once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Kinds in the order in which spans are listed: exact ones, then the field's.
EXACT = ("email", "ip", "card", "phone")
LEARNED = ("secret", "local_phone", "identity_number")
KINDS = EXACT + LEARNED

Span = tuple[str, int, int]

TOKEN = re.compile(r"\w+|[^\w\s]")
#: Most tokens of a learned span.
LONGEST = 8
#: Tokens whose spans are scored at once.
STRETCH = 1_000
LABELS = ("other", *LEARNED)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_card(text: str) -> bool:
    digits = [int(d) for d in reversed(_digits(text))]
    doubled = (sum(divmod(2 * d, 10)) for d in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    # Leading zeros do not count; a part of any length is compared by its first digits.
    return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in text.split("."))


def _emails(text: str) -> Iterator[Span]:
    """Leftmost e-mail addresses: from each ``@`` back to where its name starts and on
    over its domain, so that long runs without one are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in NAME_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", at + 1)


def exact_spans(text: str) -> list[Span]:
    """Spans with an exact form, by kind and then by start; kinds may overlap."""
    rules: tuple[tuple[str, str, re.Pattern, Callable[[str], bool]], ...] = (
        ("ip", ".", IP, _is_ip),
        ("card", "", CARD, _is_card),
        ("phone", "+", PHONE, lambda m: 9 <= len(_digits(m)) <= 15))
    return [*_emails(text), *((kind, m.start(), m.end()) for kind, sign, pattern, valid in rules if sign in text
                              for m in pattern.finditer(text) if valid(m.group()))]


def _shape(text: str) -> str:
    """Runs of digits with their length, runs of letters without, other characters as they are."""
    runs = re.sub(r"[^\W\d_]+", "a", text)
    return re.sub(r"[0-9]+", lambda m: str(min(len(m.group()), 9)), runs)


def _features(text: str, tokens: list[tuple[int, int]], i: int, j: int) -> list[str]:
    """What is known of the span of tokens ``i`` to ``j`` (exclusive)."""
    start, end = tokens[i][0], tokens[j - 1][1]
    span = text[start:end]
    before = [text[a:b] for a, b in tokens[max(0, i - 3):i]]
    word = next((w.lower() for w in reversed(before) if w.isalpha()), "")
    digits, letters = sum(map(str.isdigit, span)), sum(map(str.isalpha, span))
    mixed = "mixed" if digits and letters else "digits" if digits else "rest"
    long = min(len(span) // 4, 5) if j == i + 1 else 0
    return [f"shape {_shape(span)}" if len(span) < 24 else "shape long", f"tokens {j - i}", f"digits {min(digits, 12)}",
            f"{mixed} {long}", f"after {word} {mixed} {long > 1}", f"joined {end < len(text) and not text[end].isspace()}"]


@dataclass
class Field:
    """Weights of span features by label."""

    index: dict[str, int]
    weights: np.ndarray

    def scores(self, spans: list[list[str]]) -> np.ndarray:
        known = [[self.index.get(f, 0) for f in span] for span in spans]
        return self.weights[np.array(known)].sum(axis=1)


def _lattice(n: int, first: int = 1) -> list[tuple[int, int]]:
    """All spans that end after ``first`` to ``n`` tokens."""
    return [(i, j) for j in range(first, n + 1) for i in range(max(0, j - LONGEST), j)]


def best_spans(field: Field, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
    """The labelled spans of the best segmentation of ``tokens``."""
    best, back = [0.0] + [-np.inf] * len(tokens), [(0, 0)] * (len(tokens) + 1)
    for first in range(1, len(tokens) + 1, STRETCH):
        edges = _lattice(min(first + STRETCH - 1, len(tokens)), first)
        scores = field.scores([_features(text, tokens, i, j) for i, j in edges])
        labels = np.where([j == i + 1 for i, j in edges], scores.argmax(axis=1), 1 + scores[:, 1:].argmax(axis=1))
        chosen = np.take_along_axis(scores, labels[:, None], axis=1)[:, 0]
        for (i, j), label, score in zip(edges, labels.tolist(), chosen.tolist(), strict=True):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, label)
    found, j = [], len(tokens)
    while j:
        i, label = back[j]
        if label:
            found.append((LABELS[label], tokens[i][0], tokens[j - 1][1]))
        j = i
    return found[::-1]


def _examples(count: int = 360) -> list[tuple[str, Span | None]]:
    """Invented lines to learn from, each with at most one span."""
    pick = random.Random(7)
    chars = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    number = lambda n: chars("0123456789", n)
    hexed = lambda: chars("0123456789abcdef", pick.randint(16, 48))
    upper = lambda: chars("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16)
    mixed = lambda: chars("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", pick.randint(16, 40))
    secrets = [("password=", hexed), ("password: ", mixed), ('token = "', hexed), ("token=", mixed), ("api_key=", hexed),
               ("secret: ", mixed), ("", lambda: "AKIA" + upper()), ("key ", lambda: "AKIA" + upper()), ("", mixed)]
    phones = [lambda: f"({number(3)}) {number(3)}-{number(4)}", lambda: f"{number(3)}-{number(3)}-{number(4)}",
              lambda: f"{number(3)}.{number(3)}.{number(4)}", lambda: f"0{number(3)} {number(3)} {number(4)}"]
    plain = [lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"{number(2)}.{number(2)}.{number(4)}",
             lambda: f"{number(2)}:{number(2)}", lambda: f"{number(1)}.{number(1)}", lambda: f"{number(1)}.{number(2)}.{number(1)}",
             lambda: number(pick.randint(1, 9)), lambda: f"{number(2)},{number(3)}", lambda: f"{number(3)} {number(3)}",
             lambda: f"{number(4)}-{number(4)}", lambda: "abc"[pick.randint(0, 2)] + number(pick.randint(1, 4)),
             lambda: f"${number(3)}.{number(2)}", lambda: f"{number(2)}%", lambda: f"{number(3)}/{number(2)}",
             lambda: f"{number(1)} {number(2)} {number(1)}", lambda: number(pick.randint(10, 20))]
    word = lambda: chars("aeiou", 1) + chars("bcdfglmnprst", pick.randint(1, 6))
    made = []
    for i in range(count):
        kind = (None, None, *LEARNED)[i % 5]
        head, body = {None: lambda: ("", pick.choice(plain)()), "local_phone": lambda: ("", pick.choice(phones)()),
                      "identity_number": lambda: ("", f"{number(3)}-{number(2)}-{number(4)}"),
                      "secret": lambda: (lambda h: (h[0], h[1]()))(pick.choice(secrets))}[kind]()
        start = f"{word()} {word()} {head}"
        line = start + body + pick.choice(['"', "", ".", ","]) + f" {word()}"
        made.append((line, kind and (kind, len(start), len(start) + len(body))))
    return made


def trained(rounds: int = 60, rate: float = 0.5, shrink: float = 1e-3) -> Field:
    """The field fitted to the examples by the likelihood of their segmentations."""
    index: dict[str, int] = {"": 0}
    lines = []
    for text, span in _examples():
        tokens = [m.span() for m in TOKEN.finditer(text)]
        edges = _lattice(len(tokens))
        known = np.array([[index.setdefault(f, len(index)) for f in _features(text, tokens, i, j)] for i, j in edges])
        allowed = np.array([[j == i + 1] + [True] * len(LEARNED) for i, j in edges])
        gold = np.zeros(allowed.shape)
        for e, (i, j) in enumerate(edges):
            start, end = tokens[i][0], tokens[j - 1][1]
            if span and (start, end) == span[1:]:
                gold[e, LABELS.index(span[0])] = 1
            elif j == i + 1 and not (span and span[1] <= start < span[2]):
                gold[e, 0] = 1
        lines.append((len(tokens), np.array(edges), known, allowed, gold))
    weights, squares = np.zeros((len(index), len(LABELS))), np.full((len(index), len(LABELS)), 1e-6)
    for _ in range(rounds):
        slope = -shrink * len(lines) * weights
        for n, edges, known, allowed, gold in lines:
            scores = np.where(allowed, weights[known].sum(axis=1), -np.inf)
            np.add.at(slope, known, (gold - _marginals(n, edges, scores))[:, None, :])
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
        weights[0] = 0  # unknown features say nothing
    return Field(index, weights)


def _marginals(n: int, edges: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """How probable each labelled span is over all segmentations."""
    whole = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0
    first = np.searchsorted(edges[:, 1], np.arange(n + 2))
    for j in range(1, n + 1):
        own = slice(first[j], first[j + 1])
        ahead[j] = np.logaddexp.reduce(ahead[edges[own, 0]] + whole[own])
    for j in range(n, 0, -1):
        own = slice(first[j], first[j + 1])
        np.logaddexp.at(behind, edges[own, 0], behind[j] + whole[own])
    return np.exp(scores + (ahead[edges[:, 0]] + behind[edges[:, 1]] - ahead[n])[:, None])


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Tokens around digits: a learned span has a digit in each of its words, so
    the best segmentation is found region by region."""
    end = -1
    for m in re.finditer(r"[0-9]+", text):
        if m.start() < end:
            continue
        start = m.start()
        while start and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        while rest := re.compile(r"\S+|[ ](?=\S{0,40}[0-9])").match(text, end):
            end = rest.end()
        context = re.search(r"(\S+\s){0,2}$", text[max(0, start - 60):start])
        yield [(a + start - len(context.group()), b + start - len(context.group()))
               for a, b in (t.span() for t in TOKEN.finditer(text[start - len(context.group()):end]))]


def all_spans(field: Field, text: str) -> tuple[list[Span], list[Span]]:
    """The exact spans, and these with the learned spans that overlap none of them."""
    exact = exact_spans(text)
    more = {s for tokens in _regions(text) for s in best_spans(field, text, tokens)
            if not any(a < s[2] and s[1] < b for _, a, b in exact)}
    return exact, exact + sorted(more, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def masked(field: Field, text: str) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(all_spans(field, text)[1], key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_spans(documents: DataFrame) -> DataFrame:
    """``(doc_id, exact, spans)`` of every row: arrays of kind, start and end.

    ``exact`` has the spans with an exact form, ``spans`` also the learned ones;
    positions are code points, ends exclusive.  A null text has none.
    """
    field = trained()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(field, t.as_py() or "") for t in batch.column(1)]
            columns = [pa.array([as_rows(f[k]) for f in found], pa.list_(span)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "exact", "spans"])

    kind = "array<struct<kind: string, start: long, end: long>>"
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(find, f"doc_id long, exact {kind}, spans {kind}"))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind in brackets.

    ``n_chars`` follows the new text; a null text stays null.
    """
    replace = partial(masked, trained())

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(replace, na_action="ignore")

    return documents.withColumn("text", clean("text")).withColumn("n_chars", F.length("text").cast("long"))
