"""Source divergence against a plain version, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tracelens.llm import source_divergence, term_counts

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least):
    """Ranked divergences by comparing all sources word by word."""
    times, texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        times[lang or "", source or ""].update(words)
        texts[lang or ""].update(set(words))
    out = set()
    for (lang, source), own in times.items():
        kept = [word for word, n in texts[lang].items() if n >= least]
        whole = sum((c for (other, _), c in times.items() if other == lang), Counter())

        def shares(counts):
            total = sum(counts[word] for word in kept)
            return [1 + 10**9 * (counts[word] + 2) // (total + 2 * len(kept)) for word in kept]

        mine = shares(own)
        apart = [(p - q) ** 2 // (p + q) for p, q in zip(mine, shares(whole))]
        parts = {
            "pair": [(-sum((p - q) ** 2 // (p + q) for p, q in zip(mine, shares(counts))), other)
                     for (at, other), counts in times.items() if at == lang and other != source],
            "term": [(-f, word) for f, word, p, q in zip(apart, kept, mine, shares(whole))
                     if own[word] and p > q]}
        for part, found in parts.items():
            found.sort(key=lambda x: (x[0], x[1].encode()))
            out |= {(lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(found[:None if part == "pair" else 10], 1)}
    return out


def made_up_documents(count):
    rng = random.Random(7)
    words = ["Ka", "lo", "mi-no", "ré", "su", "İx", "z3q", *(f"w{chr(97 + n)}" for n in range(20))]
    rows = [(" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 30))),
             rng.choice(["en", "en", "de", None]), rng.choice([*"abcdefg", "", None]))
            for _ in range(count)]
    return [*rows, (None, "en", "empty"), ("", "xx", "alone"), ("once", "yy", "p"), ("", "yy", "q"),
            rows[0], rows[0], ("lo " * 50_000, "de", "long")]


@pytest.mark.parametrize("block", [1000, 3])
def test_divergences_equal_a_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", block)
    monkeypatch.setattr(source_divergence, "BLOCK_WORDS", 2 * block)
    monkeypatch.setattr(term_counts, "HELD_ENTRIES", 10 * block)
    rows = made_up_documents(200)
    found = source_divergence.source_divergence(
        spark.createDataFrame([(*row, n) for n, row in enumerate(rows)],
                              "text string, lang string, source string, value int"))
    assert {tuple(r) for r in found.collect()} == plain_divergence(rows, 10)


def test_no_documents_no_divergences(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(none).collect() == []
