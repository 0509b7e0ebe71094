"""Credentials in documents, told apart by who else has them.

Candidates come from patterns. Each candidate's hash is then counted over the
whole corpus: in how many repositories and for how many owners it stands. One
that many owners share is a copied example; one that stays with a single owner
looks like a live credential. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.tables import read_table
from tracelens.session import materialize

# kind: pattern, group that holds the credential, least length of that group
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "vendor": (r"gh[oprsu]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{16,}"
               r"|AIza[A-Za-z0-9_-]{30,}|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 20),
}
BASE_KINDS = ("assign", "access", "hex")
# A candidate held by this many owners or more is a copied example.
EXAMPLE_OWNERS = 3

SPANS = "array<struct<start:long,kind_order:int,kind:string,end:long,hash:string>>"
# Characters of a text that are looked through to take a piece out of it.
CHUNK = 4096


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each number with all before it; each step doubles how far back it looks."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def look_back(sums: Column, step: Column) -> Column:
        reach = F.pow(F.lit(2), step).cast("int")
        return F.transform(sums, lambda value, at: F.when(
            at >= reach, combine(value, F.get(sums, at - reach))).otherwise(value))

    return F.aggregate(steps, values, look_back)


def _spans_of_kind(text: Column, order: int, kind: str) -> Column:
    """Spans of one kind: positions follow from the text pieces between the matches."""
    pattern, group, least = PATTERNS[kind]
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def place(parts: Column) -> Column:
        ends = _running(F.transform(parts, lambda part: (
            part["gap"] + F.coalesce(part["match"], F.lit(0))).cast("long")), Column.__add__)
        placed = F.arrays_zip(parts.alias("part"), ends.alias("end"))
        # the value is null after the last match
        wanted = F.filter(placed, lambda p: F.length(p["part"]["value"]) >= least)
        return F.transform(wanted, lambda p: F.struct(
            (p["end"] - p["part"]["match"]).alias("start"), F.lit(order).alias("kind_order"),
            F.lit(kind).alias("kind"), p["end"].alias("end"),
            F.sha2(p["part"]["value"], 256).alias("hash")))

    # an array of one, so that the text is searched once
    found = F.get(F.transform(F.array(parts), place), F.lit(0))
    return F.when(text.rlike(pattern), found).otherwise(F.from_json(F.lit("[]"), SPANS))


def candidate_spans(text: Column) -> Column:
    """All candidates of a text by start, then kind; an empty array for null."""
    return F.array_sort(F.concat(*(
        _spans_of_kind(text, order, kind) for order, kind in enumerate(PATTERNS))))


def find_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source",
                 text: str = "text") -> DataFrame:
    """One row per document row: repository, text_hash and `secrets` in order of position.

    Each secret has start, end (exclusive; characters), kind, its hash, in how
    many repositories and for how many owners the corpus has it, and `live`:
    whether fewer than `EXAMPLE_OWNERS` owners have it. Texts without
    candidates, null and empty texts have an empty array. Rows without an owner
    count as one owner together, repeated rows as one repository.
    """
    # ids are fixed when the table is written, so repeated rows stay apart
    rows = materialize(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(repository).alias("repository"),
        F.col(owner).cast("string").alias("owner"), F.xxhash64(text).alias("text_hash"),
        candidate_spans(F.col(text)).alias("spans")), "secret-candidates")
    single = rows.select("row", "repository", F.coalesce("owner", F.lit("")).alias("owner"),
                         F.explode("spans").alias("span"))
    by_owner = (single.select(F.col("span.hash").alias("hash"), "owner", "repository").distinct()
                .groupBy("hash", "owner").agg(F.count("*").alias("repositories")))
    spread = by_owner.groupBy("hash").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    judged = single.select("row", "span", F.col("span.hash").alias("hash")).join(
        spread, "hash").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            "span.start", "span.kind_order", "span.kind", "span.end", "hash", "repositories",
            "owners", (F.col("owners") < EXAMPLE_OWNERS).alias("live")))).alias("secrets"))
    return rows.join(judged, "row", "left").select(
        F.col("repository").alias(repository), "text_hash",
        F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets"))


def redact_live_secrets(documents: DataFrame, secrets: DataFrame, repository: str = "doc_id",
                        text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace live secrets by `mark`; all rows and columns of `documents` stay."""
    live = secrets.select(
        F.col(repository).alias("_repository"), F.col("text_hash").alias("_text_hash"),
        F.transform(F.filter("secrets", lambda s: s["live"]),
                    lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        .alias("_live")).where(F.size("_live") > 0).dropDuplicates(["_repository", "_text_hash"])

    chunks = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))

    def clean(chunks: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first, last = (F.floor(at / CHUNK).cast("int") for at in (start, end))
            around = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return F.substring(around, (start % CHUNK + 1).cast("int"), (end - start).cast("int"))

        # up to where the text is replaced before each span, and after the last
        done = _running(F.concat(F.array(F.lit(0).cast("long")), F.transform(
            "_live", lambda span: span["end"])), F.greatest)
        parts = F.arrays_zip(done.alias("done"), F.col("_live").alias("span"))
        return F.array_join(F.transform(parts, lambda part: F.when(
            part["span"].isNull(), piece(part["done"], F.length(text).cast("long"))).when(
            part["span"]["start"] >= part["done"],
            F.concat(piece(part["done"], part["span"]["start"]), F.lit(mark))).otherwise("")), "")

    joined = documents.join(live, F.col(repository).eqNullSafe(F.col("_repository"))
                            & (F.xxhash64(text) == F.col("_text_hash")), "left")
    return joined.withColumn(text, F.when(F.col("_live").isNull(), F.col(text)).otherwise(
        F.get(F.transform(F.array(chunks), clean), F.lit(0)))).select(*documents.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate credentials of every row of `documents`, and how many look live."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        _listed(F.filter("secrets", lambda s: s["live"])).alias("live_spans"))
