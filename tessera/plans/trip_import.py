"""Import CSV trip exports as typed records, so that trips need not be parsed again.

Every data line becomes a record or is set aside with a reason; both kinds are parts of
one table, written in one step, so an import is either there as a whole or not at all.
Lines are known by file and line number: importing a file again adds nothing, and a file
that has grown adds only its new lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.csv_job import FIELDS_SQL
from tessera.sources import csv_lines
from tessera.sources.tables import append_table, path_exists, read_table
from tessera.workspace import job_dir

#: Fields of an export line, in order, with the types they are stored in.
RECORD = {
    "trip_id": "bigint", "vendor_id": "int", "pickup_ts": "timestamp_ntz", "dropoff_ts": "timestamp_ntz",
    "passenger_count": "int", "pickup_lon": "double", "pickup_lat": "double", "dropoff_lon": "double",
    "dropoff_lat": "double", "trip_distance": "double", "fare_amount": "double", "cab_id": "string", "note": "string",
}

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_PATTERNS = {"bigint": WHOLE_NUMBER, "int": WHOLE_NUMBER, "timestamp_ntz": WALL_CLOCK, "double": csv_lines.NUMBER_PATTERN}


def typed_field(text: Column, kind: str) -> Column:
    """A field's value, or NULL where it is missing, empty or not of its kind.  Strings stay as they are."""
    if kind == "string":
        return F.nullif(text, F.lit(""))
    trimmed = csv_lines.strip_ws(text)
    value = F.when(trimmed.rlike(_PATTERNS[kind]), trimmed.try_cast(kind))
    return F.when(F.abs(value) < float("inf"), value) if kind == "double" else value


def trip_records(lines: DataFrame) -> DataFrame:
    """Data lines as records, with ``line`` and the ``reason`` why a line is none (else NULL)."""
    fields = csv_lines.data_lines(lines).withColumn("_fields", csv_lines.split_fields(F.col("text")))
    columns = [typed_field(F.get("_fields", F.lit(i)), kind).alias(name) for i, (name, kind) in enumerate(RECORD.items())]
    reason = F.when(F.col("trip_id").isNull(), "no_trip_id").when(F.col("pickup_ts").isNull(), "no_pickup_time")
    return fields.select("source_file", "line_no", "line", *columns).withColumn("reason", reason)


def import_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Add the lines that ``out_dir`` does not hold yet; return all its records and all its rejected lines.

    The table is laid out by status and pickup date, so a query of some days reads only those.
    """
    spark = lines.sparkSession
    if path_exists(spark, out_dir):
        lines = lines.join(spark.read.parquet(out_dir).select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    records = trip_records(lines)
    accepted = F.col("reason").isNull()
    table = records.withColumns({
        "line": F.when(~accepted, F.col("line")),
        "status": F.when(accepted, "imported").otherwise("rejected"),
        "pickup_date": F.when(accepted, F.to_date("pickup_ts")),
    })
    # Each day is spread over a few tasks, so neither a busy day nor many small files build up.
    spread = table.repartition("status", "pickup_date", F.pmod(F.xxhash64("source_file", "line_no"), F.lit(8)))
    append_table(spread, out_dir, ["status", "pickup_date"])
    every = spark.read.parquet(out_dir)
    return (
        every.where("status = 'imported'").select("source_file", "line_no", *RECORD),
        every.where("status = 'rejected'").select("source_file", "line_no", "reason", "line"),
    )


def import_trip_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All trips of the exports as typed records."""
    imported, _ = import_lines(read_table(spark, data_dir, "trip_lines"), out_dir or job_dir(spark, "trip_import"))
    return imported


def _typed_sql(place: int, name: str, kind: str) -> str:
    field = f"fields[{place}]"
    if kind == "string":
        return f"nullif({field}, '') AS {name}"
    trimmed = f"regexp_replace({field}, '^\\s+|\\s+$', '', 'g')"
    value = f"TRY_CAST({trimmed} AS {'timestamp' if kind == 'timestamp_ntz' else kind})"
    finite = f" AND isfinite({value})" if kind == "double" else ""
    return f"CASE WHEN regexp_matches({trimmed}, '{_PATTERNS[kind]}'){finite} THEN {value} END AS {name}"


IMPORTED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT source_file, line_no, {", ".join(_typed_sql(i, *f) for i, f in enumerate(RECORD.items(), 1))}
  FROM ({FIELDS_SQL}))
WHERE trip_id IS NOT NULL AND pickup_ts IS NOT NULL
"""
