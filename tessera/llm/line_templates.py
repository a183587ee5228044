"""Drop lines whose template recurs across documents.

Lines are parsed as a fixed-depth template tree parses logs: a template belongs to one
token count and to its leading tokens, any token with a digit is a variable field, and in
longer lines one further quarter of the tokens may vary.  Each line therefore has up to
``1 + QUARTERS`` templates, each a 64-bit hash.  A template found in ``MIN_DOCUMENTS``
documents or more is boilerplate: the document with the smallest id keeps its line, the
others lose theirs.  A line of ``LONG_LINE`` tokens or more hardly recurs by chance, so
its exact wording is a template too, which is boilerplate from the second document on.

Most templates stand in one document.  A first scan therefore counts only rows per template,
as packed arrays of hashes.  Rows that repeat a document count more than once there, so the
result holds every recurring template and few others.  Only lines with these templates are
then stored, and their documents counted exactly.  A line that stands in a third of all
documents costs each task only its own rows.

Defined results: every document stays, at worst with an empty text; NULL texts stay NULL;
blank lines and lines of fewer than ``MIN_TOKENS`` tokens are kept; rows with the same id (or
none) and the same text are one document, which counts once and is cleaned alike; different
texts under one id are different documents; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import byte_blocks, mix, prefix_hashes, span_hashes, word_spans
from tessera.sources.tables import broadcast_small
from tessera.workspace import job_dir

MIN_DOCUMENTS = 10
MIN_TOKENS = 3
LEADING = 2
QUARTERS = 4
VARIABLE_FROM = 12
LONG_LINE = 50

#: Templates a task holds before it hands over their counts, and parts of these per shuffle partition.
HELD_TEMPLATES = 1 << 21
BUCKETS_PER_PARTITION = 4

_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_VARIABLE = np.uint64(0x5BD1E9955BD1E995)


def line_templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Templates of a block of texts: ``(document, line number, template)``, one entry per template.

    Templates of exact wordings are odd numbers, all others even.
    """
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    exact = span_hashes(prefix_hashes(data), starts, ends)
    tokens = np.where(digits[ends] > digits[starts], _VARIABLE, exact)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    breaks = np.flatnonzero(data == ord("\n"))
    line = np.searchsorted(breaks, starts)
    heads = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])]))
    sizes = np.diff(np.concatenate([heads, [len(starts)]]))
    number = line[heads] - np.searchsorted(breaks, offsets[:-1])[owner[heads]]
    place = np.arange(len(starts)) - np.repeat(heads, sizes)
    places = mix(place.astype(np.uint64))
    placed = mix(tokens + places)
    total = np.add.reduceat(placed, heads) + mix(sizes.astype(np.uint64))
    keep = sizes >= MIN_TOKENS
    found = [(owner[heads][keep], number[keep], mix(total[keep]))]
    # Templates with one variable quarter: the line's sum less the sum of that quarter.
    length = np.repeat(sizes, sizes)
    quarter = np.where(place < LEADING, -1, place * QUARTERS // length)
    for q in range(QUARTERS):
        part = np.add.reduceat(np.where(quarter == q, placed, np.uint64(0)), heads)
        long = sizes >= VARIABLE_FROM
        found.append((owner[heads][long], number[long], mix(total[long] - part[long] + np.uint64(q + 1))))
    found = [(document, line_no, template & ~np.uint64(1)) for document, line_no, template in found]
    whole = sizes >= LONG_LINE
    wording = mix(np.add.reduceat(mix(exact + places), heads) + mix(sizes.astype(np.uint64)))
    found.append((owner[heads][whole], number[whole], wording[whole] | np.uint64(1)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _template_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, _, data, offsets in byte_blocks(batch["text"]):
            document, number, template = line_templates(data, offsets)
            rows = pa.array(document + low)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(rows), batch["version"].take(rows), pa.array(number.astype(np.int32)), pa.array(template.view(np.int64))],
                ["id", "version", "line", "template"],
            )


def _packed_counts(buckets: int) -> Callable:
    """Templates and the number of rows that have them, as arrays for each of ``buckets`` parts of all hashes."""

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        templates, times = np.unique(np.concatenate(held), return_counts=True)
        bucket = ((templates >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, heads = np.unique(bucket[order], return_index=True)
        arrays = [
            pa.array([part.tobytes() for part in np.split(values[order], heads[1:])], pa.binary())
            for values in (templates, times.astype(np.uint32))
        ]
        return pa.RecordBatch.from_arrays([pa.array(found), *arrays], ["bucket", "templates", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch["text"]):
                document, _, template = line_templates(data, offsets)
                # However often a document repeats a template, it counts once.
                _, once = np.unique(mix(template + mix(document.astype(np.uint64))), return_index=True)
                if len(once):
                    held.append(template[once])
            if sum(map(len, held)) >= HELD_TEMPLATES:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    return count


def _frequent(min_documents: int) -> Callable:
    """The templates of each bucket that enough rows have; the rows come ordered by bucket."""

    def found(held: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        templates = np.frombuffer(b"".join(t for t, _ in held), np.uint64)
        order = np.argsort(templates, kind="stable")
        templates = templates[order]
        heads = np.flatnonzero(np.concatenate([[True], templates[1:] != templates[:-1]]))
        times = np.frombuffer(b"".join(n for _, n in held), np.uint32).astype(np.int64)[order]
        templates = templates[heads]
        keep = np.add.reduceat(times, heads) >= np.where(templates & np.uint64(1), 2, min_documents)
        return pa.RecordBatch.from_arrays([pa.array(templates[keep].view(np.int64))], ["template"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for bucket, *arrays in zip(*(batch[c].to_pylist() for c in ("bucket", "templates", "times"))):
                if bucket != current and held:
                    yield found(held)
                    held = []
                current = bucket
                held.append(arrays)
        if held:
            yield found(held)

    return merge


def _keyed(documents: DataFrame) -> DataFrame:
    """The documents with a key: the id, and a hash of the text in case an id has several texts."""
    rest = F.struct(*[documents[c] for c in documents.columns if c != "text"]).alias("_row")
    return documents.select(
        F.coalesce(documents["doc_id"].cast("long"), F.lit(-(1 << 62))).alias("id"),
        F.xxhash64(documents["text"]).alias("version"), documents["text"].alias("text"), rest,
    )


def _least_documents(min_documents: int) -> Column:
    return F.when(F.col("template").bitwiseAND(F.lit(1)) == 1, 2).otherwise(min_documents)


def boilerplate_lines(spark: SparkSession, documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``id, version, lines``: numbers of the lines to drop, per document that has any."""
    path = job_dir(spark, "line_templates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = _keyed(documents).select("id", "version", "text")
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    frequent = stored(
        texts.select("text").mapInArrow(_packed_counts(buckets), "bucket long, templates binary, times binary")
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_frequent(min_documents), "template long"),
        "frequent",
    )
    lines = texts.mapInArrow(_template_rows, "id long, version long, line int, template long")
    lines = stored(lines.join(broadcast_small(frequent), "template"), "lines")
    recurring = stored(
        lines.select("template", "id", "version").distinct()
        .groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "version")).alias("keeper"))
        .where(F.col("n") >= _least_documents(min_documents)).select("template", "keeper"),
        "recurring",
    )
    return (
        lines.join(broadcast_small(recurring), "template")
        .where((F.col("id") != F.col("keeper.id")) | ~F.col("version").eqNullSafe(F.col("keeper.version")))
        .groupBy("id", "version").agg(F.collect_set("line").alias("lines"))
    )


def _cleaned(spark: SparkSession, documents: DataFrame) -> DataFrame:
    dropped = boilerplate_lines(spark, documents)
    parts = F.when(F.col("lines").isNotNull(), F.split("text", "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), F.size("_parts") - 1), F.col("lines"))
    return (
        _keyed(documents).join(dropped, ["id", "version"], "left").withColumn("_parts", parts)
        .withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("_parts", i)), "\n")))
    )


def drop_boilerplate(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents, with the same columns, less their boilerplate lines."""
    text = F.col("text")
    return _cleaned(spark, documents).select(*[text if c == "text" else F.col(f"_row.`{c}`") for c in documents.columns])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without recurring lines, and how many lines it lost."""
    cleaned = _cleaned(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select(F.col("_row.doc_id"), F.coalesce(F.size("lines"), F.lit(0)).alias("dropped_lines"), "text")
