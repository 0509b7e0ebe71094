"""Text quality rules against a plain version, and their verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tracelens.llm import text_quality

# Made-up languages: each has its own common words and endings.
COMMON = {"aa": "the of and to in is".split(), "bb": "der und die das von zu".split()}


def sentence(rng, lang, count):
    rare = [f"{rng.choice('klmnprst')}{rng.choice('aeiou')}{rng.choice(['rés', 'tion', 'be'])}"
            for _ in range(count)]
    return " ".join(rng.choice(COMMON[lang]) if rng.random() < 0.5 else word for word in rare)


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[n:n + 5]) for n in range(len(words) - 4)]
    times, lines = Counter(windows), text.split("\n")
    repeated = {n + k for n, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(line.strip(" \t\n\r\v\f")) and line in lines[:n]
                for n, line in enumerate(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


@pytest.fixture(scope="module")
def corpus():
    """Texts of two languages, then odd ones; the last five are junk that the distances find."""
    rng = random.Random(3)
    good = [(sentence(rng, lang, rng.randint(60, 400)), lang)
            for lang in ["aa", "aa", "bb"] * 40]
    good += [(sentence(rng, "bb", 300), None), (sentence(rng, "aa", 300), ""),
             (sentence(rng, "aa", 20), "rare"), ("xyz " * 3 + sentence(rng, "bb", 12), "bb")]
    base = [(None, "aa"), ("", "bb"), (" \n\t", None), ("one two", "aa"), ("a b c d e " * 50, "aa"),
            ("same line\nsame line\n\n \n \nsame  line\n" + "é ü x# <b> " * 9, "bb"),
            ("ka lo " * 100_000, "aa")]
    junk = [("".join(rng.choice("|*#$%&") + w + "$$" + " " for w in sentence(rng, "aa", 90).split()),
             "aa"), (" ".join(f"{rng.random()}" for _ in range(80)), "bb")]
    junk += [(" ".join(f"q{rng.choice('aeiou')}{rng.choice('xyzw')}k{n}e".replace(str(n), "")
                       + "uvw"[n % 3] * (n % 7) for n in range(400)), "aa")]
    return good, base, junk


def test_measures_and_verdicts(spark, corpus):
    good, base, junk = corpus
    texts = [*good, *base, *junk]
    rows = spark.createDataFrame(
        [(n, text, lang, "x", n) for n, (text, lang) in enumerate(texts)],
        "doc_id long, text string, lang string, n_words string, key int")
    found = {r.doc_id: r for r in text_quality.judge_quality(rows).collect()}
    assert len(found) == len(texts)
    for n, (text, _) in enumerate(texts):
        row = found[n]
        assert plain_measures(text) == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines,
                                        row.n_repeat_words, row.base_failed), text
    assert [n for n in range(len(good)) if not found[n].kept] == []
    assert not any(found[n].kept for n in range(len(good) + len(base), len(texts)))
    assert found[len(good) - 2].class_distance is None  # too few documents for a reference


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert text_quality.judge_quality(none).collect() == []


def test_repeated_runs_of_many_different_words():
    words = [b"%d" % n for n in range(50_000)]
    assert text_quality.repeated_words(words) == 0
    assert text_quality.repeated_words(words + words[7:14]) == 14


def test_distance_is_zero_for_equal_and_one_for_disjoint_shares():
    a, b = np.array([[0.5, 0.5, 0.0]]), np.array([0.0, 0.0, 1.0])
    assert text_quality.distance(a, a[0]) == pytest.approx([0.0])
    assert text_quality.distance(a, b) == pytest.approx([1.0])
