"""Personal data in text: fixed patterns plus a semi-Markov conditional random field.

The patterns find regular e-mail addresses, IP addresses, card and phone numbers.
The random field looks at the stretches of text that hold digits or an @ sign and
scores whole candidate spans by features of their shape and surroundings. Dynamic
programming over spans of bounded length picks boundaries and types together.
It finds variants that the patterns miss, such as phone numbers without a country
code; what the patterns found always stays.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MAX_ATOMS = 16  # longest candidate span, in atoms
MAX_CHARS = 254  # and in characters: no mail address may be longer
CUE_CHARS = 12  # characters before a span in which its cue word stands
ATOMS_AT_ONCE = 2000  # first atoms of the candidate spans that are scored together

EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

ATOM = re.compile(r"[^\W_]+|\s+|.", re.S)
MARKED = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
# What shows that a span was cut short: it goes on across a separator or without one.
CONTINUED_LEFT = re.compile(r"\w[._@/-]?$|[+(]$|\d $")
CONTINUED_RIGHT = re.compile(r"[._@/-]?\w| \d")
CUES = {
    "email": {"mail", "email", "e-mail", "contact", "write", "adresse"},
    "ip": {"ip", "host", "server", "address", "addr"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "carte", "karte", "tarjeta"},
    "phone": {"call", "phone", "tel", "telephone", "fax", "mobile", "cell", "telefon"},
}

# Made-up sentences; {kind:text} marks personal data.
LABELLED_TEXTS = """
call {phone:(017) 555-7713} after six
you can reach me at {phone:017-555-7713}, any time
tel {phone:+1 (974) 555-3436} or write
phone: {phone:030 5550 1234} in the office
fax {phone:+49 30 5550 1234}.
her number is {phone:555-0142 118} today
mobile {phone:(0151) 555 01 234}; thanks
write to {email:anna.k@mail.example.com} soon
mail {email:34@mail7.example.com}, please
contact {email:first_last+news@example.co.uk}!
from {email:j@example.org} and {email:sales@shop.example.net}
the host {ip:97.51.17.173} answered
traffic from {ip:10.0.0.254} and {ip:192.168.1.1} stopped
login at {ip:233.254.104.120}:8080 failed
card {card:4111 1111 1111 1111} was charged
visa {card:4111-1111-1111-1111}, thanks
paid with {card:4111111111111111} today
amex {card:3782 822463 10005} declined
in 2014 there were 35 of them, 12 more than in 2013
version 1.2.3 was released on 2014-05-17
it took 12.5 seconds, or 3.75 minutes
order 100200300400 has 3 items at 19.99 each
section 4.1.2.1.7 of part 3
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" here
score 21-14, 21-19 and 11-9
id 9807915 in table 12
the years 1999 2000 2001 2002 were good
follow @someone and @other2 now
between 08:15 and 17:45 on 12/11/2015
they sold 1 234 567 units for 99 000 each
isbn 978-3-16-148410-0 in print
between 100 and 200 of 1000 people
"""


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in digits[::-1]]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns, (kind number, start, end), by kind and position."""
    spans = []
    free, at = 0, text.find("@")
    while at >= 0:
        domain = EMAIL_DOMAIN.match(text, at)
        if domain:
            start = at  # the name runs back from the @ over its characters
            while start > free and (text[start - 1].isascii() and text[start - 1].isalnum()
                                    or text[start - 1] in "._%+-"):
                start -= 1
            if start < at:
                free = domain.end()
                spans.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255
               for part in found[0].split(".")):
            spans.append((1, found.start(), found.end()))
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = found[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, found.start(), found.end()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, found[0])) <= 15:
                spans.append((3, found.start(), found.end()))
    return spans


def span_features(span: str, before: str, after: str, cue: str) -> list[float]:
    """Features of a whole candidate span and of the characters and word around it."""
    groups = re.findall(r"[0-9]+", span) if span.isascii() else []
    digits = "".join(groups)
    n = len(digits)
    numeric = not re.search(r"[^0-9 ().+-]", span)
    return [
        1.0,
        bool(re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)*\.[A-Za-z]{2,}", span)),
        len(groups) == 4 and bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}", span))
        and all(len(g) < 4 and int(g) < 256 for g in groups),
        numeric and 13 <= n <= 19 and luhn(digits),
        numeric and 8 <= n <= 13 and "." not in span,
        numeric and span[0] in "+(",
        numeric and len(groups) >= 2 and min(map(len, groups)) >= 2 and max(map(len, groups)) <= 4,
        numeric and len(groups) == 1,
        numeric and span.count("(") == span.count(")"),
        numeric and bool(re.match(r"[+(]?0", span)),
        not numeric,
        n < 8,
        n > 15,
        bool(CONTINUED_LEFT.search(before)),
        bool(CONTINUED_RIGHT.match(after)),
        *(cue in CUES[kind] for kind in KINDS),
    ]


def _atoms(text: str) -> list[tuple[int, int]]:
    """Starts and ends of the words, white spaces and other characters of a text."""
    return [found.span() for found in ATOM.finditer(text)]


class SpanField:
    """A semi-Markov conditional random field over atoms of text.

    A labelling cuts a text into personal data spans of at most `MAX_ATOMS`
    atoms and single other atoms. Its score is the sum of its spans' scores.
    """

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = weights

    @staticmethod
    def candidates(text: str, atoms: list[tuple[int, int]], low: int = 0,
                   high: int | None = None) -> tuple[list, list]:
        """Candidate spans (first atom, last + 1) that start at atoms low to high, and features."""
        spans, features = [], []
        for first in range(low, len(atoms) if high is None else min(high, len(atoms))):
            start = atoms[first][0]
            if not (text[start].isalnum() or text[start] in "+("):
                continue
            word = ""
            if first >= 2:
                before = text[max(0, start - 2 * CUE_CHARS):start].rstrip(" :.=\n\t")
                word = re.split(r"[^\w-]", before[-CUE_CHARS:].lower())[-1]
            for last in range(first, min(first + MAX_ATOMS, len(atoms))):
                end = atoms[last][1]
                if end - start > MAX_CHARS:
                    break
                if not text[end - 1].isalnum() or not MARKED.search(text, start, end):
                    continue
                spans.append((first, last + 1))
                features.append(span_features(
                    text[start:end], text[max(0, start - 2):start], text[end:end + 2], word))
        return spans, features

    def fit(self, examples: list[tuple[str, list[tuple[int, int, int]]]],
            steps: int = 200, rate: float = 0.5, decay: float = 0.003) -> SpanField:
        """Maximise the labelled spans' log-likelihood by gradient steps."""
        prepared = []
        for text, labels in examples:
            atoms = _atoms(text)
            spans, features = self.candidates(text, atoms)
            matrix = np.array(features, float).reshape(len(spans), -1)
            wanted = np.zeros((len(spans), len(KINDS)))
            for kind, start, end in labels:
                wanted[spans.index(next((a, b) for a, b in spans if atoms[a][0] == start
                                        and atoms[b - 1][1] == end)), kind] = 1
            if len(spans):
                prepared.append((len(atoms), np.array(spans), matrix, wanted))
        self.weights = np.zeros((prepared[0][2].shape[1], len(KINDS)))
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(steps):
            gradient = -decay * self.weights
            for n, spans, matrix, wanted in prepared:
                scores = matrix @ self.weights
                gradient += matrix.T @ (wanted - self._marginals(n, spans, scores))
            squares += gradient ** 2
            self.weights += rate * gradient / np.sqrt(squares)
        return self

    @staticmethod
    def _marginals(n: int, spans: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Probability of each span and kind, by sums over all labellings."""
        total = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
        for at in range(1, n + 1):
            ending = spans[:, 1] == at
            ahead[at] = np.logaddexp.reduce(
                [ahead[at - 1], *(ahead[spans[ending, 0]] + total[ending])])
        for at in range(n - 1, -1, -1):
            starting = spans[:, 0] == at
            behind[at] = np.logaddexp.reduce(
                [behind[at + 1], *(behind[spans[starting, 1]] + total[starting])])
        around = ahead[spans[:, 0]] + behind[spans[:, 1]] - ahead[n]
        return np.exp(scores + around[:, None])

    def decode(self, text: str) -> list[tuple[int, int, int]]:
        """The best labelling's spans: (kind number, start, end)."""
        atoms = _atoms(text)
        n = len(atoms)
        ending: dict[int, list[tuple[int, int, float]]] = {}  # first atom, kind, score
        for low in range(0, n, ATOMS_AT_ONCE):
            spans, features = self.candidates(text, atoms, low, low + ATOMS_AT_ONCE)
            if spans:
                scores = np.array(features, float) @ self.weights
                tops = scores.max(axis=1)
                for number in np.flatnonzero(tops > 0).tolist():
                    first, last = spans[number]
                    ending.setdefault(last, []).append(
                        (first, int(scores[number].argmax()), float(tops[number])))
        if not ending:
            return []
        best, chosen = [0.0], [None]
        for at in range(1, n + 1):
            score, pick = best[-1], None
            for first, kind, top in ending.get(at, ()):
                if best[first] + top > score:
                    score, pick = best[first] + top, (first, kind)
            best.append(score)
            chosen.append(pick)
        found, at = [], n
        while at:
            if chosen[at] is None:
                at -= 1
            else:
                first, kind = chosen[at]
                found.append((kind, atoms[first][0], atoms[at - 1][1]))
                at = first
        return found[::-1]


def labelled_examples() -> list[tuple[str, list[tuple[int, int, int]]]]:
    """`LABELLED_TEXTS` as plain texts with their spans."""
    examples = []
    for line in LABELLED_TEXTS.strip().splitlines():
        text, spans, at = "", [], 0
        for mark in re.finditer(r"\{(\w+):([^}]*)\}", line):
            text += line[at:mark.start()]
            spans.append((KINDS.index(mark[1]), len(text), len(text) + len(mark[2])))
            text, at = text + mark[2], mark.end()
        examples.append((text + line[at:], spans))
    return examples


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of neighbouring white-space-delimited words that hold a digit or an @."""
    start = end = -1
    found = MARKED.search(text)
    while found:
        at = found.start()
        left = at
        while left > max(end, 0) and not text[left - 1].isspace():
            left -= 1
        space = SPACE.search(text, at)
        right = space.start() if space else len(text)
        if start >= 0 and text[end:left].isspace() and left - end <= 2:
            end = right
        else:
            if start >= 0:
                yield start, end
            start, end = left, right
        found = MARKED.search(text, right)
    if start >= 0:
        yield start, end


def personal_data(text: str | None, field: SpanField) -> tuple[list, list]:
    """Spans of the patterns, and further ones of the random field that touch none of them."""
    if not text:
        return [], []
    base = pattern_spans(text)
    starts, ends = [], []  # what the patterns cover, in order and without overlaps
    for start, end in sorted((start, end) for _, start, end in base):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    more = []
    for start, end in _stretches(text):
        if start + 8 > end:
            continue  # too short for anything but what the patterns find
        near = bisect_right(starts, start) - 1
        if near >= 0 and end <= ends[near] + 1:
            continue
        lead = text[max(0, start - CUE_CHARS):start]
        for kind, a, b in field.decode(lead + text[start:end]):
            a, b = a + start - len(lead), b + start - len(lead)
            near = bisect_right(ends, a)  # the first that ends behind a
            if a >= start and (near == len(ends) or starts[near] >= b):
                more.append((kind, a, b))
    return base, more


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add `patterns` and `found`: arrays of (kind, start, end) in characters, end exclusive.

    `patterns` holds what the fixed patterns find, `found` those and the random
    field's further spans, both by kind and position. Null and empty texts have none.
    """
    field = SpanField().fit(labelled_examples())

    def listed(spans):
        return [{"kind": KINDS[kind], "start": a, "end": b} for kind, a, b in sorted(spans)]

    @F.pandas_udf("patterns array<struct<kind:string,start:long,end:long>>, "
                  "found array<struct<kind:string,start:long,end:long>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [personal_data(text, field) for text in batch]
            yield pd.DataFrame({"patterns": [listed(base) for base, _ in rows],
                                "found": [listed(base + more) for base, more in rows]})

    return documents.withColumn("_spans", find(F.col(text))).select(
        *(c for c in documents.columns if c not in ("patterns", "found")), "_spans.*")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data spans of every row of `documents`."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(_count_of(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(_listed("patterns"), 256).alias("base_sha256"),
                        _listed("found").alias("spans"))
