"""Rule-based quality filter, compiled from a threshold table into one projection.

Each rule bounds the ratio of two measurements of a document.  The measurements and
the verdict are built-in Spark expressions, so the filter runs inside the scan stage:
no shuffle, no user function, and memory bounded by the longest document of a task.

Defined results: a NULL or blank text has no words and is rejected; repeated rows are
judged alike; extra columns are ignored by :func:`quality_report` and kept by
:func:`keep_good_documents`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import SPACE_CHARS, split_words


class Rule(NamedTuple):
    """Keep a document if ``least <= measure / per <= most``; an empty denominator passes."""

    measure: str
    per: str
    least: float
    most: float


#: Word length, symbol, stop-word and repeated-line ratios of running prose.
RULES = (
    Rule("word_chars", "n_words", 2.0, 12.0),
    Rule("n_symbols", "n_words", 0.0, 0.25),
    Rule("n_stop_words", "n_words", 0.05, 1.0),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
)

#: Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the of and to in is that it for with as was on be at by this are from or an have not "
    "de la le les et des que en du un une est pour qui dans au sur par pas "
    "el los las y una por con para se del lo como "
    "der die und das den von mit zu ist im nicht ein eine auf dem als auch"
).split()

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_INDEX_BITS = (1 << 24) - 1


def _repeated_trigrams(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a three-word window that occurs twice or more.

    Window hashes are packed with their position and sorted, so equal windows become
    neighbours; the full hash then confirms each match.  Packing costs some bits of the hash.
    If different windows agree in the rest, or the text is too long for the position, whole
    hashes are sorted instead.
    """
    n = F.size("_words")
    docs = docs.withColumn(
        "_windows",
        F.when(
            n >= 3,
            F.transform(
                F.sequence(F.lit(0), n - 3),
                lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    docs = docs.withColumn(
        "_sorted",
        F.sort_array(
            F.transform("_windows", lambda h, i: h.bitwiseAND(F.lit(~_INDEX_BITS)).bitwiseOR(i.cast("long")))
        ),
    )

    def same(x: Column, y: Column) -> Column:
        full = lambda v: F.get("_windows", v.bitwiseAND(F.lit(_INDEX_BITS)).cast("int"))
        return F.coalesce(x.bitwiseXOR(y).between(0, _INDEX_BITS) & (full(x) == full(y)), F.lit(False))

    packed = F.transform(
        F.filter("_sorted", lambda x, j: same(x, F.get("_sorted", j - 1)) | same(x, F.get("_sorted", j + 1))),
        lambda x: x.bitwiseAND(F.lit(_INDEX_BITS)),
    )

    def clashes(x: Column, j: Column) -> Column:
        before = F.get("_sorted", j - 1)
        return F.coalesce(x.bitwiseXOR(before).between(0, _INDEX_BITS) & ~same(x, before), F.lit(False))

    unclear = (F.size("_windows") > _INDEX_BITS) | (F.size(F.filter("_sorted", clashes)) > 0)
    whole = F.when(F.col("_unclear"), F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))))

    def twin(x: Column, j: Column) -> Column:
        return F.coalesce(F.get("_whole", j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get("_whole", j + 1)["h"] == x["h"], F.lit(False))

    docs = docs.withColumn("_unclear", unclear).withColumn("_whole", whole)
    exact = F.transform(F.filter("_whole", twin), lambda x: x["i"])
    docs = docs.withColumn("_starts", F.sort_array(F.when(F.col("_unclear"), exact).otherwise(packed)))
    covered = F.transform(
        "_starts", lambda s, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_starts", i + 1) - s, F.lit(3).cast("long")))
    )
    return docs.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))


def measure(texts: DataFrame) -> DataFrame:
    """Add the measurements the rules use to a table with a ``text`` column."""
    text = F.coalesce("text", F.lit(""))
    docs = texts.withColumn("_words", split_words(F.col("text"))).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    )
    docs = _repeated_trigrams(docs)
    values = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    # Filters are not pushed below an inlined row, so a filter on a measurement doesn't compute it again.
    return docs.select(*texts.columns, F.inline(F.array(values)))


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression over the measurements."""
    return reduce(
        and_,
        (F.coalesce(F.try_divide(r.measure, r.per).between(r.least, r.most), F.lit(True)) for r in rules),
        F.lit(True),
    )


def quality_report(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measurements and verdict of every document."""
    measured = measure(documents.select("doc_id", "text"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & passes(rules)).alias("kept"),
        "n_lines", "n_stop_words",
    )


def keep_good_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    whole = documents.select(F.col("text"), F.struct(*[documents[c] for c in documents.columns]).alias("_row"))
    return measure(whole).where(~base_failed() & passes(rules)).select("_row.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
