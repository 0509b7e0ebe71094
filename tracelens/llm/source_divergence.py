"""How much the sources of a corpus differ in the words they use.

Each language keeps the words that enough of its documents have. A source's smoothed
share of every kept word, in billionths, is compared with the same share in each other
source of its language and in the language as a whole. The measure is the triangular
divergence (p - q)^2 / (p + q) in whole numbers, so results are exact and do not depend
on the order in which parts are added up.

All pairs of sources times all words form a cube. It is cut along its three axes: a task
owns one block of sources, another one and a block of words. It gets the shares of this
cell and adds up the divergences over its words; a sum over the blocks of words completes
them. No task holds a whole source or a whole language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.tables import read_table
from tracelens.llm.term_counts import count_words
from tracelens.session import materialize

MIN_DOCUMENTS = 10  # documents of a language that have a kept word
TOP_WORDS = 10  # most distinctive words reported per source
SHARE_UNIT = 1_000_000_000
BLOCK_SOURCES = 64  # sources along one side of a cell, on average
BLOCK_WORDS = 4096  # words of a cell, on average

GROUP = ["lang", "source"]
CELL = ["lang", "left", "right", "word_block"]


def _share(times: Column, total: str, kept: str = "kept") -> Column:
    """Smoothed share of a word with `times` of `total` occurrences of `kept` words."""
    above = F.lit(SHARE_UNIT).cast("decimal(10,0)") * (times + 2).cast("decimal(19,0)")
    return 1 + F.call_function("div", above, (F.col(total) + 2 * F.col(kept)).cast("decimal(20,0)"))


def _compare_cell(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every source of the left block from every one of the right, in this cell.

    Rows without a word describe a source: its share of the words that it lacks, and how
    many words are to be counted as such here. The first block of words counts all of the
    language's words, and every block takes off those that it compares one by one.
    """
    _, left, right, _ = key
    about = rows[rows["word"].isna()].sort_values("source")
    sources, unused = about["source"].to_numpy(), about["share"].to_numpy(np.int64)
    entries = rows[rows["word"].notna()]
    column, present = pd.factorize(entries["word"])
    shares = np.repeat(unused[:, None], len(present) + 1, axis=1)  # the last column: an unused word
    shares[np.searchsorted(sources, entries["source"]), column] = entries["share"]
    times = np.ones(len(present) + 1, np.int64)
    times[-1] = about["words"].iloc[0] - len(present)

    of_left = np.flatnonzero(about["block"] == left)
    of_right = np.flatnonzero(about["block"] == right)
    found = []
    for one in of_left:
        others = of_right[of_right != one]
        apart = shares[others] - shares[one]
        values = (apart * apart // np.maximum(shares[others] + shares[one], 1)) @ times
        found.append(pd.DataFrame({"source": sources[one], "item": sources[others],
                                   "value": values}))
    pairs = pd.concat(found) if found else pd.DataFrame(
        {"source": [], "item": [], "value": np.zeros(0, np.int64)})
    if left != right:  # the measure is symmetric
        pairs = pd.concat([pairs, pairs.rename(columns={"source": "item", "item": "source"})])
    return pairs.assign(lang=key[0])[["lang", "source", "item", "value"]]


def _pair_divergences(groups: DataFrame, used: DataFrame) -> DataFrame:
    """Divergence of each two sources of a language over all its kept words.

    `groups` has the block of every source and how many blocks of sources and of words its
    language has, `used` the shares of the words that a source has.
    """
    about = groups.withColumn("word_block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest("word_blocks", F.lit(1)) - 1))).select(
            *GROUP, "block", "blocks", "word_block", F.lit(None).cast("string").alias("word"),
            F.when(F.col("kept") > 0, _share(F.lit(0), "total")).otherwise(0).alias("share"),
            F.when(F.col("word_block") == 0, F.col("kept")).otherwise(0).alias("words"))
    entries = used.select(*GROUP, "block", "blocks", "word_block", "word", "share",
                          F.lit(0).cast("long").alias("words"))
    # a block of sources meets every block of its language, itself included, once
    met = about.unionByName(entries).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = met.select(
        "lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "word_block", "source", "block", "word", "share", "words")
    partial = cells.groupBy(*CELL).applyInPandas(
        _compare_cell, "lang string, source string, item string, value long")
    return partial.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, text: str = "text") -> DataFrame:
    """Divergences of every source (lang, source) of `documents`, ranked from the largest.

    Part `pair` has each other source of the language as `item`; part `term` has the
    `TOP_WORDS` words that set the source apart most among those it uses more than its
    language does. Ties go to the smaller item. A missing language or source counts as ''.
    Sources without words take part; a language that keeps no words has divergences of 0.
    """
    named = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in GROUP}
    groups = documents.select(*(value.alias(name) for name, value in named.items())).distinct()
    counts = materialize(count_words(documents, named, text), "source-words")
    vocabulary = counts.groupBy("lang", "word").agg(
        F.sum("times").alias("lang_times"), F.sum("texts").alias("texts")).where(
            F.col("texts") >= MIN_DOCUMENTS)
    used = materialize(counts.join(vocabulary.drop("texts"), ["lang", "word"]).select(
        *GROUP, "word", "times", "lang_times"), "kept-source-words")
    words = used.groupBy("lang", "word").agg(F.first("lang_times").alias("lang_times"))
    languages = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks")).join(
            words.groupBy("lang").agg(
                F.count("*").alias("kept"), F.sum("lang_times").alias("lang_total")),
            "lang", "left").select(
                "lang", "blocks", F.coalesce("kept", F.lit(0)).alias("kept"), "lang_total",
                F.ceil(F.col("kept") / BLOCK_WORDS).alias("word_blocks"))
    totals = used.groupBy(*GROUP).agg(F.sum("times").alias("total"))
    groups = materialize(groups.join(totals, GROUP, "left").join(languages, "lang").select(
        *GROUP, F.coalesce("total", F.lit(0)).alias("total"), "kept", "lang_total", "blocks",
        "word_blocks", F.pmod(F.xxhash64("source"), F.col("blocks")).alias("block")), "source-groups")

    word_block = F.pmod(F.xxhash64("word"), F.col("word_blocks")).alias("word_block")
    shares = used.join(groups, GROUP).select(
        *GROUP, "word", "block", "blocks", word_block, _share(F.col("times"), "total").alias("share"),
        _share(F.col("lang_times"), "lang_total").alias("lang_share"))
    pairs = _pair_divergences(groups, shares)
    apart = F.col("share") - F.col("lang_share")
    terms = shares.where(apart > 0).select(
        *GROUP, F.col("word").alias("item"), F.call_function(
            "div", apart * apart, F.col("share") + F.col("lang_share")).alias("value"))

    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = [part.select(*GROUP, F.lit(name).alias("part"), "item", "value",
                          F.row_number().over(order).alias("rank"))
              for name, part in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_WORDS))


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of `documents`, and their most distinctive words."""
    return source_divergence(read_table(spark, data_dir, "documents"))
