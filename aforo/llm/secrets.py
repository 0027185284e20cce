"""Find secrets, and link the parts of credentials that are weak evidence alone.

Named secrets, access key ids and long hexadecimal keys are reported wherever
they stand. A user name, a bare 40-character key or an endpoint is harmless by
itself; it is reported when the parts that complete it stand within ``REACH``
characters in the same document. That interval join is made of running extremes over the
parts of a document in text order, so crowded documents make no pairs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.sources.storage import cut_lineage
from aforo.sources.tables import read_table

# Characters between the end of a part and the start of the next that can belong together.
REACH = 300
REDACTED = "[secret]"


class Part(NamedTuple):
    """A kind of credential part: matches count if their ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int
    role: str
    weak: bool = False


# In the order in which spans with one start are listed.
PARTS = (
    Part(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2, 8, "secret",
    ),
    Part("access", r"AKIA[A-Z0-9]+", 0, 16, "identifier"),
    Part("hex", r"[0-9a-f]{32,}", 0, 32, "secret"),
    Part(
        "user",
        r"(?i)\b(user(?:_?name)?|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@_.-]+)",
        2, 3, "identifier", weak=True,
    ),
    Part(
        "key",
        r"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))"
        r"(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}",
        0, 40, "secret", weak=True,
    ),
    Part(
        "endpoint",
        r"\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\x00-\x20\"'<>]+",
        0, 10, "endpoint", weak=True,
    ),
)
FOUND = "array<struct<rank:int,at:int,before:int,length:int,counts:boolean>>"


def _found(text: Column, rank: int, part: Part) -> Column:
    """All matches of a part, each with the length of the text between it and the match before."""
    expression = F.lit(part.pattern)
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, expression, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, expression, F.lit(part.group)).alias("value"),
        F.split(text, part.pattern, -1).alias("before"),
    )
    # What follows the last match has no match of its own.
    listed = F.filter(zipped, lambda m: m["match"].isNotNull())
    rows = F.transform(
        listed,
        lambda m, at: F.struct(
            F.lit(rank).alias("rank"),
            at.alias("at"),
            F.length(m["before"]).alias("before"),
            F.length(m["match"]).alias("length"),
            (F.length(m["value"]) >= part.least).alias("counts"),
        ),
    )
    return F.when(F.regexp_like(text, expression), rows).otherwise(F.array().cast(FOUND))


def credential_parts(text: Column) -> Column:
    """Every match of every part in a text, as an array; a null text has none."""
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*(_found(whole, rank, part) for rank, part in enumerate(PARTS)))


def _of_parts(name: str) -> Column:
    return F.element_at(F.array(*(F.lit(getattr(part, name)) for part in PARTS)), F.col("rank") + 1)


def link_parts(parts: DataFrame) -> DataFrame:
    """The spans to report, from ``parts`` (row, parts).

    Returns row, rank (the place of the kind in ``PARTS``), kind, weak, start and
    stop (in characters, stop exclusive). A weak identifier needs a secret within
    reach, a weak secret an identifier, and an endpoint both. Weak parts inside a
    span that is reported anyway are left out.
    """
    found = parts.repartition("row").select("row", F.explode("parts").alias("part")).select("row", "part.*")
    so_far = Window.partitionBy("row", "rank").orderBy("at")
    placed = (
        found.withColumn("stop", F.sum(F.col("before") + F.col("length")).over(so_far))
        .withColumn("start", F.col("stop") - F.col("length"))
        .where("counts")
        .select("row", "rank", _of_parts("kind").alias("kind"), _of_parts("role").alias("role"),
                _of_parts("weak").alias("weak"), "start", "stop")
    )
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)

    def beside(role: str) -> Column:
        own = F.col("role") == role
        before = F.max(F.when(own, F.col("stop"))).over(earlier) >= F.col("start") - REACH
        after = F.min(F.when(own, F.col("start"))).over(later) <= F.col("stop") + REACH
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    complete = (
        F.when(F.col("role") == "identifier", beside("secret"))
        .when(F.col("role") == "secret", beside("identifier"))
        .otherwise(beside("secret") & beside("identifier"))
    )
    inside = F.coalesce(F.max(F.when(~F.col("weak"), F.col("stop"))).over(earlier) >= F.col("stop"), F.lit(False))
    judged = placed.withColumn("reported", ~F.col("weak") | (complete & ~inside))
    return judged.where("reported").select("row", "rank", "kind", "weak", "start", "stop")


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row per
    row: doc_id and spans, an array of (start, rank, kind, weak, stop) in text
    order. A null or empty text has no spans, and rows that share a doc_id are
    searched each for itself.
    """
    searched = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", credential_parts(F.col("text")).alias("parts")
    )
    # Kept, so that a row has the same number wherever it is read.
    searched = cut_lineage(searched)
    spans = (
        link_parts(searched.where(F.size("parts") > 0).select("row", "parts"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "weak", "stop"))).alias("spans"))
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return searched.join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = REDACTED) -> DataFrame:
    """``docs``, all rows and columns, with ``mark`` in place of each secret in text.

    Spans that overlap are replaced together. Null texts stay null.
    """
    parts = credential_parts(F.col("text"))
    untouched = docs.where(F.size(parts) == 0)
    held = F.struct("*").alias("doc")
    searched = cut_lineage(
        docs.select(held, parts.alias("parts")).where(F.size("parts") > 0)
        .withColumn("row", F.monotonically_increasing_id())
    )
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    running = Window.partitionBy("row").orderBy("start", "rank")
    apart = F.coalesce(F.col("start") > F.max("stop").over(earlier), F.lit(True))
    united = (
        link_parts(searched.select("row", "parts"))
        .withColumn("apart", apart.cast("int"))
        .withColumn("run", F.sum("apart").over(running))
        .groupBy("row", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )
    text = F.col("doc.text")
    # What is kept lies between the end of one span and the start of the next.
    kept = F.zip_with(
        F.concat(F.array(F.lit(0).cast("long")), F.col("spans.stop")),
        F.concat(F.col("spans.start"), F.array(F.length(text).cast("long"))),
        lambda start, stop: F.substring(text, start.cast("int") + 1, (stop - start).cast("int")),
    )
    rewritten = searched.join(united, "row", "left").select(
        F.col("doc").withField("text", F.when(F.col("spans").isNull(), text).otherwise(F.array_join(kept, mark))).alias("doc")
    )
    return untouched.unionByName(rewritten.select("doc.*"))


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Search all documents of ``folder``.

    Returns doc_id, the number of named secrets, access key ids and hexadecimal
    keys (n_assign, n_access, n_hex), base_sha256 (of their spans, written
    kind:start:stop and joined by commas) and spans (all of them, written alike).
    """
    def written(spans: Column) -> Column:
        each = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")))
        return F.array_join(each, ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: ~s["weak"])
    kinds = [part.kind for part in PARTS if not part.weak]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(number, kinds),
        F.sha2(written(certain), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )

