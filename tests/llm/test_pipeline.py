"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, small_trace):
    documents = spark.read.parquet(f"{small_trace}/documents.parquet")
    kept, sizes = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_trace)
        assert kept.columns == documents.columns
        kept = spark.createDataFrame(kept.collect(), documents.schema)
        sizes.append(kept.count())
    assert sizes[0] >= sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, small_trace)
    assert packed.select("doc_id").distinct().count() == sizes[4]


def test_rows_without_or_with_repeated_ids_are_judged_one_by_one(spark, workdir):
    passage = " ".join(f"b{n}" for n in range(30))
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(
        f"{workdir}/benchmark.parquet")
    copied, other = (" ".join(f"{w}{n}" for n in range(30)) for w in "cd")
    rows = [(None, copied), (None, copied), (7, other), (7, other), (7, passage), (None, passage)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(
        f"{workdir}/documents.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, workdir)
    assert sorted(r.text for r in clean.collect()) == [copied, copied, other, other]
    single = corpus_pipeline.drop_near_copies(spark, docs, workdir)
    assert sorted(r.text for r in single.collect()) == [passage, copied, other]


def test_pipeline_without_documents_or_with_clashing_columns(spark, workdir):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(
        f"{workdir}/benchmark.parquet")
    schema = ("doc_id long, text string, lang string, source string, n_chars long, "
              "row_number string, toxicity string")
    rows = [(n, " ".join(f"w{n}x{k}" for k in range(12)), "en", "s", 1, "kept", "kept")
            for n in range(5)]
    for documents in (rows, []):
        docs = spark.createDataFrame(documents, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, workdir)
        assert {tuple(r)[5:] for r in docs.collect()} == {r[5:] for r in documents}
        assert corpus_pipeline.STAGES[-1][1](spark, docs, workdir).count() == len(documents)
