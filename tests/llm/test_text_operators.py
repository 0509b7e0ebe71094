"""The text operators against plain versions of themselves, on rows made up here.

Every table holds odd rows: nulls, empty and blank texts, repeated rows, very long texts.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tracelens.llm import (
    blocks,
    byte_model,
    credentials,
    decontamination,
    html_text,
    neighbours,
    packing,
    personal_data,
    recent_values,
    similarity_join,
    tables,
    token_counts,
    toxicity,
    word_model,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ré", "su") for b in ("", "na", "to", "vel")]
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def sentences(seed: int, count: int, longest: int = 60) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(1, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Texts with odd rows and a column that clashes with the operators' own names."""
    texts = [None, "", " \n\t", *sentences(1, 20), *sentences(1, 2), "word, " * 30_000]
    rows = [(n, text, None if n % 3 else f"site{n % 5}", n) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long")


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


# --- near copies -----------------------------------------------------------------------------

def plain_groups(rows):
    """Group of each text by comparing all pairs."""
    sets, group = {}, {}
    for key, text in rows:
        words = text.encode().lower().split() if text else []
        sets[key] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        group[key] = key
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def test_similarity_join_finds_all_links(spark):
    rng = random.Random(2)
    bases = [s.split() for s in sentences(3, 10, 45)]
    rows = [(900, None), (901, ""), (902, " \n")]
    for n in range(250):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 4)}"
        rows.append((n, rng.choice([" ", "\n "]).join(words)))
    found = similarity_join.shingle_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == plain_groups(rows)


def test_large_neighbourhoods_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", 10)
    base = (sentences(4, 1, 1)[0] + " ").join(f"w{k}" for k in range(60)).split()
    rows = [(n, " ".join(base[:n] + [f"x{n}"] + base[n + 1:])) for n in range(55)]
    found = similarity_join.shingle_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == plain_groups(rows)


def test_rows_stored_twice_link_no_more_texts(spark):
    shared = [f"s{n}" for n in range(20)]
    texts = [" ".join(shared + [f"{own}{n}" for n in range(20)]) for own in "abc"]
    rows = [(n, text) for n, text in enumerate([*texts, texts[0] + " end"])]
    found = similarity_join.shingle_groups(
        spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert len(found) == 2 * len(rows)
    assert {(r[0], (r[1], r[2])) for r in found} == set(plain_groups(rows).items())


def test_similarity_join_without_rows(no_documents):
    assert similarity_join.shingle_groups(no_documents).collect() == []


# --- benchmark passages ----------------------------------------------------------------------

def plain_hits(text, items, window):
    words = [w.decode() for w in decontamination.words_of(text.encode())] if text else []
    hit, names = set(), set()
    for name, item in items:
        other = item.lower().split() if item else []
        for start in range(max(1, len(other) - window + 1)):
            passage = other[start:start + window]
            for at in range(len(words)):
                if passage and words[at:at + len(passage)] == passage:
                    hit.update(range(at, at + len(passage)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block_words", [1_000_000, 12])
def test_benchmark_passages(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    rng = random.Random(5)
    draw = lambda most: " ".join(rng.choices("a b c é".split(), k=rng.randint(0, most)))
    items = [(n, draw(7)) for n in range(6)] + [(6, None), (7, "")]
    rows = [(n, draw(25)) for n in range(30)] + [(30, None), (31, "")]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), window=4)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {key: plain_hits(text, items, 4) for key, text in rows}


# --- secrets and personal data ---------------------------------------------------------------

# Made-up credentials.
KEY, COPIED = "9f86d081884c7d659a2feaa0c55ad015", "0123456789abcdef01234567"


def test_rows_keep_their_own_hits_with_a_large_benchmark(spark, monkeypatch):
    items = [(f"i{k}", " ".join(f"{k}w{n}" for n in range(15))) for k in range(3)]
    rows = [(None, items[0][1]), (None, items[1][1]), (5, items[2][1]), (5, items[2][1])]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 10)
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted((r.doc_id or 0, r["items"], r.n_hit) for r in found) == [
        (0, ["i0"], 15), (0, ["i1"], 15), (5, ["i2"], 15), (5, ["i2"], 15)]


def test_secrets_and_who_has_them(spark):
    rows = [(0, f'é token = "{KEY}" and', "a"), (1, f"password: {COPIED}", "a"),
            (2, f"Api_Key={COPIED}", "b"), (3, f"x {COPIED} y {COPIED}", "c"), (4, None, "c"),
            (5, "", None), (6, "token: abc", "a"), (7, "password=token:abcdef", "a"),
            (8, "AKIA" + "Q" * 16 + " AKIASHORT", None), (0, f'é token = "{KEY}" and', "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = credentials.find_secrets(documents)
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)")
    for row in found.collect():
        text = rows[row.doc_id][1] or ""
        spans = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) > 5]
        spans += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
                  if len(m[0]) >= 20]
        spans += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text)
                  if len(m[0]) >= 24]
        order = ("assign", "access", "hex")
        assert [(s.start, s.kind, s.end) for s in row.secrets] == sorted(
            spans, key=lambda s: (s[0], order.index(s[1])))
    clean = {r.doc_id: r.text for r in credentials.redact_live_secrets(documents, found).collect()}
    assert clean[0] == 'é [SECRET]" and' and clean[8] == "[SECRET] AKIASHORT"
    assert clean[3] == rows[3][1] and clean[4] is None and clean[5] == ""


def test_long_lists_of_secrets_are_replaced_whole(spark):
    # made-up hashes and assignments that overlap them, with letters of two bytes between
    rng = random.Random(5)
    hashes = ["%064x" % rng.getrandbits(256) for _ in range(300)]
    text = "é ".join(("token=" if n % 3 == 0 else "") + h for n, h in enumerate(hashes))
    docs = spark.createDataFrame([(1, "a", text), (2, "a", None), (3, "a", "é" * 9000)],
                                 "doc_id long, source string, text string")
    secrets = credentials.find_secrets(docs)
    found = {r.doc_id: r.secrets for r in secrets.collect()}
    assert [text[s.start:s.end] for s in found[1] if s.kind == "hex"] == hashes
    assert [s.start for s in found[1] if s.kind == "assign"] == [
        m.start() for m in re.finditer("token=", text)]
    assert found[2] == found[3] == []
    clean = {r.doc_id: r.text for r in credentials.redact_live_secrets(docs, secrets).collect()}
    assert clean == {1: "é ".join(["[SECRET]"] * 300), 2: None, 3: "é" * 9000}


def test_personal_data_in_long_texts_is_found_like_in_short_ones():
    field = personal_data.SpanField().fit(personal_data.labelled_examples())
    # made-up numbers, in one long stretch of words with digits
    line = "7 10.0.0.254 call (017) 555-7713 99\n"
    many = 1500
    base, more = personal_data.personal_data(line * many, field)
    one_base, one_more = personal_data.personal_data(line, field)
    assert one_more

    def repeated(spans):
        return sorted((kind, a + n * len(line), b + n * len(line))
                      for kind, a, b in spans for n in range(many))

    assert sorted(base) == repeated(one_base) and sorted(more) == repeated(one_more)


def test_personal_data_patterns_and_field(spark):
    # Made-up addresses and numbers.
    texts = ["mail bob.k@example.com, host 10.1.2.3", "call (212) 555 0199 today", None, "",
             "+1 (569) 555-6633 4111111111111111 end", "year 2014, 35 people"]
    found = personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    named = [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found] for r in found]
    assert named[0] == [("email", "bob.k@example.com"), ("ip", "10.1.2.3")]
    assert named[1] == [("phone", "(212) 555 0199")]
    assert named[2] == named[3] == named[5] == []
    assert ("card", "4111111111111111") in named[4]


def test_personal_data_patterns_match_plain_expressions():
    rng = random.Random(6)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choices("12 .-@a+()é", k=rng.randint(0, 25)))
        want = [(0, m.start(), m.end()) for m in email.finditer(text)]
        assert [s for s in personal_data.pattern_spans(text) if s[0] == 0] == want


# --- language models -------------------------------------------------------------------------

def test_byte_model_is_a_distribution_that_learns(spark, odd_documents, monkeypatch):
    texts = [byte_model.coded_bytes(r.text.encode() if r.text else None)
             for r in odd_documents.orderBy("doc_id").collect()]
    sequences, counts = np.unique(byte_model.byte_sequences(texts), return_counts=True)
    model = byte_model.ContextTreeModel(sequences, counts, byte_model.SharedContexts(
        byte_model.shared_nodes(sequences, counts)))
    for context in (b"ka lo", b"zzzzz", b"\n\n\n\n\n"):
        start = np.uint64(int.from_bytes(context, "big") << 8)
        chances = np.exp(model.score(start + np.arange(256, dtype=np.uint64)).astype(float))
        assert chances.sum() == pytest.approx(1, abs=1e-4)
    # many blocks and parts give what one model of all sequences gives
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(blocks, "PART_BYTES", 20_000)
    learnt = odd_documents.withColumn("training", F.lit(True))
    scored = {r.row: r for r in byte_model.score_texts(learnt).collect()}
    assert len(scored) == len(texts)
    for row, text in enumerate(texts):
        want = model.score(byte_model.byte_sequences([text])).sum() / math.log(10)
        assert scored[row].score == pytest.approx(want, rel=1e-5)
    assert scored[0].score == scored[1].score == scored[2].score < 0
    assert all(r.bits_per_byte < 5 for r in scored.values() if r.n_bytes > 50)


def test_rare_sequences_keep_their_whole_context():
    sequences = np.random.default_rng(4).integers(0, 1 << 48, 450_000, np.uint64)
    sequences = np.unique((sequences & np.uint64(0xFFFFFF000000)) | np.uint64(0x616263))
    counts = np.ones(len(sequences), np.int64)
    model = byte_model.ContextTreeModel(sequences, counts, byte_model.SharedContexts(
        byte_model.shared_nodes(sequences, counts)))
    level = np.uint64(1)
    nodes = byte_model._node_keys(byte_model.DEPTH, level, sequences >> np.uint64(8))
    assert len(sequences) > 400_000 and not np.isnan(model.decisions.find(nodes)).any()


def test_word_scores_match_counts(spark):
    texts = [None, "", *sentences(7, 30), "unseen words only"]
    rows = [(n, text, n < 25) for n, text in enumerate(texts)]
    found = word_model.score_words(
        spark.createDataFrame(rows, "row long, text string, training boolean")).collect()
    tokens = [[*(text or "").split(), "\n"] for text in texts]
    counts = Counter(t for own in tokens[:25] for t in own)
    total = sum(counts.values())
    for row in found:
        own = tokens[row.row]
        want = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert row.base_score == pytest.approx(want)
        assert (row.n_tokens, row.train_tokens) == (len(own), total)
        assert row.n_known == sum(counts[t] > 0 for t in own)


def test_frequent_words_travel_once_per_block(spark, monkeypatch):
    rows = [(n, "the " * 500 + f"w{n % 7} w{n}", n % 2 == 1) for n in range(64)]
    table = spark.createDataFrame(rows, "row long, text string, training boolean").coalesce(1)
    whole = sorted(word_model.score_words(table).collect())
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 17_000)
    monkeypatch.setattr(blocks, "PART_BYTES", 9_000)
    corpus = blocks.in_blocks(table)
    packed = blocks.count_keys(corpus, word_model._words_of, lambda words: words).collect()
    assert len({r.block for r in packed}) == 8 and len({r.part for r in packed}) > 1
    the = word_model._words_of([b"the"])[0]
    held = [dict(zip(np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["counts"], np.uint32)))
            for r in packed]
    assert [own[the] for own in held if the in own] == [4 * 500] * 8
    pieces = sorted(word_model.score_words(table).collect())
    assert [r[:4] for r in whole] == [r[:4] for r in pieces]
    assert [r[4] for r in whole] == pytest.approx([r[4] for r in pieces])
    assert whole[0].train_tokens == 32 * 503


def test_toxicity_separates_classes(spark):
    rng = random.Random(8)
    rows = []
    for n, text in enumerate(sentences(9, 600, 80)):
        words = text.split()
        if n % 4 == 0:  # made-up abuse: one stem with changing ends
            words.insert(rng.randrange(len(words) + 1), "grumpf" + rng.choice(WORDS))
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models, weights = toxicity.fit_toxicity(labelled.where("doc_id < 400"))
    scored = toxicity.score_toxicity(labelled.where("doc_id >= 400"), models, weights).collect()
    right = np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in scored])
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.toxicity < 0.5
               for r in toxicity.score_toxicity(odd, models, weights).collect())


# --- tokens and packing ----------------------------------------------------------------------

def test_token_counts_match_a_unigram_tokenizer(spark, odd_documents):
    from tokenizers import Tokenizer, models

    pieces = token_counts.load_pieces(f"{TOKENIZERS}/{token_counts.PIECES_FILE}")
    other = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
    found = token_counts.count_tokens(odd_documents, pieces).collect()
    for row in found:
        assert row.n_tokens == sum(len(other.encode("▁" + w).ids)
                                   for w in (row.text or "").split())


def test_packing_round_trip(spark, odd_documents):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/{packing.TOKENIZER_FILE}"
    tokenizer, texts = Tokenizer.from_file(path), {r.doc_id: r.text for r in odd_documents.collect()}
    pieces = packing.pack_documents(odd_documents.select("doc_id", "text"), path, 512).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for key, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(by_document[key], key=lambda p: p.piece)
        assert [(p.piece, p.start, p.length, p.ids_crc32) for p in own] == [
            (n, a, len(ids[a:a + 512]), zlib.crc32(ids[a:a + 512].tobytes()))
            for n, a in enumerate(range(0, len(ids), 512))]
    for places in by_sequence.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(by_sequence) <= -(-sum(p.length for p in pieces) // 512) + 1


def test_plan_holds_every_piece_once():
    rng = random.Random(10)
    for _ in range(20):
        histogram = Counter(rng.choices(range(1, 65), k=rng.randint(0, 400)))
        plan = packing.plan_sequences(histogram, 64)
        assert sum((Counter(parts * repeats) for repeats, parts in plan), Counter()) == histogram
        assert all(sum(parts) <= 64 for _, parts in plan)


# --- neighbours and pages --------------------------------------------------------------------

def test_neighbours_recall_and_unusable_vectors(spark):
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[50:90] = vectors[7]  # many equal rows: the smaller ids come first
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    result = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5)
    for row in result.orderBy("rank").collect():
        found[row.query_id].append(row.vec_id)
    assert sorted(found) == list(range(0, 600, 20))
    recall = []
    for query, got in found.items():
        products = vectors.astype(float) @ vectors[query].astype(float)
        products[query] = -np.inf
        want = np.lexsort((np.arange(600), -np.round(products, 12)))[:5]
        recall.append(len(set(want.tolist()) & set(got)) / 5)
    assert np.mean(recall) >= 0.9
    assert neighbours.nearest_neighbours(table.where("vec_id > 2000"), table).collect() == []


def test_blocks_are_judged_by_length_and_neighbours():
    table = np.array(html_text.LABELLED_BLOCKS, float)
    tree = html_text.fit_tree(table[:, :-1], table[:, -1])
    assert (html_text.classify(tree, table[:, :-1]) == table[:, -1]).all()
    menu = "<ul><li><a href=a>Home</a><li><a href=b>All news</a></ul>"
    story = "<p>" + "the river rose again last night " * 9
    page = (f"<div>{menu}<div>Signed in as guest</div>{menu}</div>"
            f"<div><h2>High water</h2>{story}{story}</div><div>{menu}<div>All rights kept</div></div>")
    assert html_text.main_text(page, tree) == " ".join(
        ["High water", *("the river rose again last night " * 18).split()])
    # inside an article the same short lines are text
    article = f"<article><p>Signed in as guest{menu}{story}</article>"
    assert html_text.main_text(article, tree).startswith("Signed in as guest Home All news the")


def test_main_text_of_pages(spark):
    article = ("<article><h1>A &amp; B</h1><p>First  long<br>paragraph <b>of</b> text.<p>So."
               "<div class='comments'>nice post</div></article>")
    pages = [
        f"<head><title>t</title></head><nav><a href=x>Home</a></nav>{article}<footer>&copy;</footer>",
        "<script>var a='<p>no</p>'</script><!-- <p>no</p> -->" + article[:60],
        None, "", "<<>><p", "plain < text",
    ]
    found = html_text.extract_main_text(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"))
    texts = [r.text for r in found.orderBy("page_id").collect()]
    assert texts[0] == "A & B First long paragraph of text. So."
    assert texts[1] == "A & B First long paragraph of"
    assert texts[2:4] == ["", ""] and texts[5] == "plain < text"


@pytest.mark.parametrize("wrapper", [
    "div class='layout has-sidebar'", "div class='elementor-widget'", "div class=overflow-hidden",
    "div class='widget'", "form id=page", "div data-state='hidden'"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_wrappers_of_the_text_are_not_furniture(wrapper, element):
    table = np.array(html_text.LABELLED_BLOCKS, float)
    tree = html_text.fit_tree(table[:, :-1], table[:, -1])
    body = "Plain words of a long paragraph. " * 10
    page = (f"<nav><a href=x>Home</a></nav><{wrapper}><{element}><p>{body}</p></{element}>"
            f"<div class='box sidebar'>More to read</div><div hidden>Unseen</div>"
            f"</{wrapper.split()[0]}><footer>Legal</footer>")
    assert html_text.main_text(page, tree) == body.strip()


def test_empty_tables(no_documents):
    pieces = f"{TOKENIZERS}/{packing.TOKENIZER_FILE}"
    assert packing.pack_documents(no_documents, pieces).collect() == []
    assert credentials.find_secrets(no_documents).collect() == []
    assert personal_data.find_personal_data(no_documents).collect() == []


# --- tables without what an operator looks for --------------------------------------------------

def test_texts_without_near_copies_stay_apart(spark):
    rows = [(n, " ".join(f"w{n}x{k}" for k in range(12))) for n in range(40)]
    found = similarity_join.shingle_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {n: (8, n) for n, _ in rows}


@pytest.mark.parametrize("label,score", [(None, 0), (0, 0), (1, 1)])
def test_labels_of_one_class_or_none(spark, odd_documents, label, score):
    labelled = odd_documents.withColumn("toxic", F.lit(label).cast("int"))
    models, weights = toxicity.fit_toxicity(labelled)
    scored = toxicity.score_toxicity(odd_documents, models, weights).toPandas()["toxicity"]
    assert len(scored) == odd_documents.count() and (abs(scored - score) < 0.45).all()


def test_frequent_values_stay_and_others_go():
    asked = []
    values = recent_values.RecentValues(lambda key: asked.append(key) or key * 2, 5)
    for n in range(100):
        assert values["often"] == "oftenoften" and values[n] == 2 * n
        assert len(values) + len(values.older) <= 10
    assert asked.count("often") == 1


def test_row_numbers_do_not_depend_on_file_splits(spark, workdir):
    spark.range(20_000).selectExpr("id", "id as file_path").repartition(3).write.parquet(f"{workdir}/t")
    readings = []
    for size in ("4k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        numbered = tables.number_rows(spark.read.parquet(f"{workdir}/t"), "row")
        readings.append({r.id: r.row for r in numbered.collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert readings[0] == readings[1] and len(set(readings[0].values())) == 20_000


def main_text_of(page):
    table = np.array(html_text.LABELLED_BLOCKS, float)
    return html_text.main_text(page, html_text.fit_tree(table[:, :-1], table[:, -1]))


@pytest.mark.parametrize("element", ["<svg class='icon' />", "<iframe src=x/>", "<svg><path d='M0'/></svg>"])
def test_text_goes_on_after_embedded_elements(element):
    body = "Plain words of a long paragraph. " * 10
    assert main_text_of(f"<article><p>{body}{element}</p><p>{body}</p></article>") == (body * 2).strip()


@pytest.mark.parametrize("name", ["comment-list", "cookie-banner", "site-footer", "left_sidebar"])
def test_compound_names_mark_furniture(name):
    body = "Plain words of a long paragraph. " * 10
    other = "Something else that readers or owners of the page have to say here. " * 2
    page = f"<div class='page'><p>{body}</p><p>{body}</p></div><div class='{name}'><p>{other}</p></div>"
    assert main_text_of(page) == (body * 2).strip()


@pytest.mark.parametrize("rows", [1, 10, 25, 60])
def test_small_tables_give_as_many_neighbours_as_asked_for(spark, rows):
    vectors = np.random.default_rng(rows).standard_normal((rows, 8))
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table).groupBy("query_id").count().collect()
    assert {r["count"] for r in found} == ({min(20, rows - 1)} if rows > 1 else set())
