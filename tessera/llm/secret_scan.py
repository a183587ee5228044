"""Find credentials in text, and link the parts of credentials that are weak alone.

Three kinds are reported wherever they stand: assignments to secret names, access key
identifiers and long hexadecimal runs.  Random-looking tokens, account names and
endpoints are weak candidates: each is reported only if the two other roles of a
credential (identifier, secret, endpoint) stand within ``SCOPE`` characters of it.

Spans come from splitting a text at its matches, all in built-in expressions.  The
linking is an interval join: spans are cut into position bins, and semi joins on
document and bin check the distance, so neither a long document nor a common host
makes more rows than it has spans.

Defined results: NULL and empty texts have no spans; positions are code points, end
exclusive; rows that repeat a document are scanned separately; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.workspace import job_dir

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


class Kind(NamedTuple):
    """A pattern; ``group`` of a match must have ``least`` characters or more and match ``also``."""

    name: str
    pattern: str
    role: str
    weak: bool = False
    group: int = 0
    least: int = 1
    also: str | None = None


KINDS = (
    Kind("assign", r"(?i:(password|passwd|secret|token|api_?key))" + _VALUE, "secret", group=2, least=6),
    Kind("access", r"AKIA[A-Z0-9]+", "identifier", least=20),
    Kind("hex", r"[0-9a-f]{24,}", "secret", least=24),
    Kind("key", r"[A-Za-z0-9+/_-]{20,}+", "secret", True, also=r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"),
    Kind("account", r"(?i:(user_?name|user_?id|client_?id|account|login))" + _VALUE, "identifier", True, group=2, least=3),
    Kind("endpoint", r"[a-z][a-z0-9+]{1,15}+://[^\x20\x09-\x0D\"'<>]+|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b", "endpoint", True),
)

SCOPE = 200

#: Matches of a text are placed in runs of this many, since adding to a list copies it.
RUN = 128

_SPANS = "array<struct<start:int,end:int>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _add_spans(docs: DataFrame, kind: Kind) -> DataFrame:
    """Add column ``kind.name``: the pattern's matches that satisfy the kind's limits, in text order.

    The pieces between the matches and the matches themselves add up to the text, which
    gives every match its position.
    """
    pattern = F.lit(kind.pattern)
    docs = docs.withColumn("_gaps", F.split("text", kind.pattern, -1))
    found = F.size("_gaps") > 1
    none = F.array().cast("array<string>")
    docs = docs.withColumn("_hits", F.when(found, F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(none))
    docs = docs.withColumn(
        "_parts", F.when(found, F.regexp_extract_all("text", pattern, F.lit(kind.group))).otherwise(none) if kind.group else F.col("_hits")
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["_gaps"])
        end = start + F.length(x["_hits"])
        good = F.length(x["_parts"]) >= kind.least
        if kind.also:
            good &= x["_parts"].rlike(kind.also)
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(good, F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end"))))
            .otherwise(state["spans"]).alias("spans"),
        )

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def placed(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(RUN))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pieces, first, RUN), empty, step))

    def joined(runs: Column) -> Column:
        # Spans count from the start of their run; the runs before it add up to where that is.
        starts = F.aggregate(runs, F.array(F.lit(0)), lambda at, run: F.array_append(at, F.element_at(at, -1) + run["at"]))
        moved = lambda run, by: F.transform(
            run["spans"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"))
        )
        return F.flatten(F.zip_with(runs, F.slice(starts, 1, F.size(runs)), moved))

    spans = _once(_once(F.arrays_zip("_gaps", "_hits", "_parts"), placed), joined)
    return docs.withColumn(kind.name, F.when(found, spans).otherwise(F.array().cast(_SPANS))).drop("_gaps", "_hits", "_parts")


def find_parts(documents: DataFrame) -> DataFrame:
    """``row, doc_id, parts``: the spans of every kind, by start and then by the order of ``KINDS``."""
    docs = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    for kind in KINDS:
        docs = _add_spans(docs, kind)
    tagged = [
        F.transform(kind.name, lambda s: F.struct(s["start"].alias("start"), F.lit(no).alias("kind"), s["end"].alias("end")))
        for no, kind in enumerate(KINDS)
    ]
    return docs.select("row", "doc_id", F.array_sort(F.concat(*tagged)).alias("parts"))


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak spans (``row, start, kind, end``) that both other roles of a credential stand near."""
    roles = F.array(*[F.lit(k.role) for k in KINDS])
    weak = [no for no, k in enumerate(KINDS) if k.weak]
    spans = parts.select("row", F.inline("parts")).withColumn("role", F.get(roles, F.col("kind")))
    linked = spans.where(F.col("kind").isin(weak))
    for role in ("identifier", "secret", "endpoint"):
        near = spans.where(F.col("role") == role).select(
            F.col("row").alias("_row"), (F.col("start") - scope).alias("_from"), (F.col("end") + scope).alias("_to")
        ).withColumn("_bin", F.explode(F.sequence(F.floor(F.col("_from") / scope), F.floor(F.col("_to") / scope))))
        binned = linked.withColumn("bin", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
        close = (F.col("row") == F.col("_row")) & (F.col("bin") == F.col("_bin")) & (F.col("start") <= F.col("_to")) & (F.col("end") >= F.col("_from"))
        linked = binned.join(near, close, "left_semi").drop("bin").distinct()
    return linked.drop("role")


def _listed(parts: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", F.get(names, p["kind"]), p["start"], p["end"])), ",")


def scan_secrets(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Counts and spans of the credentials in every document."""
    path = job_dir(spark, "secret_scan")
    find_parts(documents).write.parquet(path)
    parts = spark.read.parquet(path)
    strong = [no for no, k in enumerate(KINDS) if not k.weak]
    links = linked_parts(parts).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("links"))
    docs = parts.select("row", "doc_id", F.filter("parts", lambda p: p["kind"].isin(strong)).alias("base")).join(links, "row", "left")
    count = lambda no: F.size(F.filter("base", lambda p: p["kind"] == no)).cast("long")
    every = F.when(F.col("links").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "links")))
    return docs.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(every).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return scan_secrets(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
