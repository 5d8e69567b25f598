"""Parsing of raw CSV lines dropped in the landing area.

Input is a table of lines ``(file_name, line_no, arrived_at, raw_line)``, as
read from the landed files.  Every rule is a native expression, so a feed of
any size is parsed in one pass with no Python in the hot path.

Trip files hold ``id,start,end,lon_start,lat_start,lon_end,lat_end,cost``.
Vendor files hold ``id,vendor``.  Complaint files are standard quoted CSV
whose narratives may span lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.functions.time import duration_seconds, parse_timestamp
from hackney.sources.quoted_csv import quoted_records
from hackney.sources.tables import (
    LANDED_LINES_SCHEMA,
    TRIP_SCHEMA,
    VENDOR_MAP_SCHEMA,
    split_fields,
)

TRIP_FILE_PREFIX = "trips_"
VENDOR_FILE_PREFIX = "trip_vendors_"
COMPLAINT_FILE_PREFIX = "complaints_"

INTEGER_REGEX = r"^[+-]?[0-9]+\z"
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Rejection reasons for trip lines, in the order the rules are applied.
TRIP_REASONS = ("field_count", "bad_id", "bad_timestamp", "bad_number")
VENDOR_REASONS = ("field_count", "bad_id", "bad_vendor")

NUMBER_FIELDS = ("lon_start", "lat_start", "lon_end", "lat_end", "cost")

# Lines per bucket when scanning a file in line order (see operators.positions).
LINES_PER_BUCKET = 4096


def strip_line_end(raw_line: Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.regexp_replace(raw_line, r"\r\z", "")


def trimmed_fields(line: Column) -> Column:
    """Split at every comma and trim surrounding spaces from each field."""
    return F.transform(F.split(line, ",", -1), lambda f: F.trim(f))


def parse_long(text: Column) -> Column:
    """Optionally signed decimal integer within 64 bits, else null."""
    return F.when(text.rlike(INTEGER_REGEX), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Optionally signed decimal integer within 32 bits, else null."""
    return F.when(text.rlike(INTEGER_REGEX), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Finite decimal number (no words, NaN, NA or empty text), else null."""
    value = F.when(text.rlike(DECIMAL_REGEX), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Name of the first failing check, or null when all pass."""
    expr = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def classify_trip_lines(lines: DataFrame) -> DataFrame:
    """Judge every line of the landed trip files on its own.

    Adds ``outcome`` (``blank``, ``header``, ``accepted`` or ``rejected``),
    ``reason`` (the first rule a rejected line breaks) and the typed trip
    fields, which are set on accepted lines.
    """
    trip_lines = lines.where(F.col("file_name").startswith(TRIP_FILE_PREFIX))
    prepared = trip_lines.withColumn("_line", strip_line_end(F.col("raw_line"))).withColumn(
        "_f", trimmed_fields(F.col("_line"))
    )
    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    typed = {
        "id": parse_long(field(0)),
        "start_ts": parse_timestamp(field(1)),
        "end_ts": parse_timestamp(field(2)),
        **{name: parse_decimal(field(3 + i)) for i, name in enumerate(NUMBER_FIELDS)},
    }
    parsed = prepared.withColumns(typed)
    bad_number = reduce(
        lambda a, b: a | b, [F.col(name).isNull() for name in NUMBER_FIELDS]
    )
    reason = _first_failure(
        [
            (F.size("_f") != 8, "field_count"),
            (F.col("id").isNull(), "bad_id"),
            (F.col("start_ts").isNull() | F.col("end_ts").isNull(), "bad_timestamp"),
            (bad_number, "bad_number"),
        ]
    )
    outcome = (
        F.when(F.col("_line") == "", "blank")
        .when(field(0) == "id", "header")
        .when(reason.isNull(), "accepted")
        .otherwise("rejected")
    )
    judged = parsed.withColumn("outcome", outcome).withColumn(
        "reason", F.when(F.col("outcome") == "rejected", reason)
    )
    return judged.drop("_line", "_f")


TRIP_INGEST_COLUMNS = (
    "id", "start_ts", "end_ts", "lon_start", "lat_start", "lon_end", "lat_end", "cost",
    "file_name", "line_no", "arrived_at",
)
QUARANTINE_COLUMNS = ("file_name", "line_no", "raw_line", "reason")
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw_line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
ORIGIN_FIELDS = [
    f for f in LANDED_LINES_SCHEMA.fields if f.name in ("file_name", "line_no", "arrived_at")
]
TRIP_INGEST_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, *ORIGIN_FIELDS])


def accepted_trips(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("outcome") == "accepted").select(*TRIP_INGEST_COLUMNS)


def rejected_lines(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS)


def classify_vendor_lines(lines: DataFrame) -> DataFrame:
    """Judge every line of the landed vendor files; see :func:`classify_trip_lines`."""
    vendor_lines = lines.where(F.col("file_name").startswith(VENDOR_FILE_PREFIX))
    prepared = vendor_lines.withColumn("_line", strip_line_end(F.col("raw_line"))).withColumn(
        "_f", trimmed_fields(F.col("_line"))
    )
    parsed = prepared.withColumns(
        {"id": parse_long(F.get(F.col("_f"), 0)), "vendor": parse_int(F.get(F.col("_f"), 1))}
    )
    reason = _first_failure(
        [
            (F.size("_f") != 2, "field_count"),
            (F.col("id").isNull(), "bad_id"),
            (F.col("vendor").isNull(), "bad_vendor"),
        ]
    )
    outcome = (
        F.when(F.col("_line") == "", "blank")
        .when(reason.isNull(), "accepted")
        .otherwise("rejected")
    )
    judged = parsed.withColumn("outcome", outcome).withColumn(
        "reason", F.when(F.col("outcome") == "rejected", reason)
    )
    return judged.drop("_line", "_f")


VENDOR_INGEST_COLUMNS = ("id", "vendor", "file_name", "line_no", "arrived_at")
VENDOR_INGEST_SCHEMA = T.StructType([*VENDOR_MAP_SCHEMA.fields, *ORIGIN_FIELDS])


def accepted_vendors(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("outcome") == "accepted").select(*VENDOR_INGEST_COLUMNS)


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed trip or vendor file: counts of blank, header, accepted and
    rejected lines.  ``n_lines`` is their sum."""
    outcomes = ["id", "file_name", "arrived_at", "outcome"]
    trips = classify_trip_lines(lines).select(*outcomes).withColumn("kind", F.lit("trips"))
    vendors = classify_vendor_lines(lines).select(*outcomes).withColumn("kind", F.lit("vendors"))
    both = trips.unionByName(vendors)
    def count_of(name: str) -> Column:
        return F.count_if(F.col("outcome") == name)

    return both.groupBy("file_name", "kind").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count("*").alias("n_lines"),
        count_of("blank").alias("n_blank"),
        count_of("header").alias("n_header"),
        count_of("accepted").alias("n_accepted"),
        count_of("rejected").alias("n_rejected"),
    )


def late_lines(accepted: DataFrame, min_lag_s: int = 86_400) -> DataFrame:
    """Accepted trip lines that landed more than ``min_lag_s`` after pickup."""
    lagged = accepted.withColumn("lag_s", duration_seconds("start_ts", "arrived_at"))
    return lagged.where(F.col("lag_s") > min_lag_s).select(
        "file_name", "line_no", "id", "start_ts", "arrived_at", "lag_s"
    )


# ---------------------------------------------------------------------------
# Complaint files: quoted CSV whose fields may span lines.

COMPLAINT_FIELDS = "received STRING, product STRING, narrative STRING"


def complaint_records_from_lines(lines: DataFrame) -> DataFrame:
    """Reassemble and parse quoted CSV records of the landed complaint files.

    See :mod:`hackney.sources.quoted_csv` for the quotes.  Each file's first record is
    its header.
    """
    complaint_lines = lines.where(F.col("file_name").startswith(COMPLAINT_FILE_PREFIX))
    records = quoted_records(
        complaint_lines, strip_line_end(F.col("raw_line")), F.floor(F.col("line_no") / LINES_PER_BUCKET)
    )
    first_record = records.groupBy("file_name").agg(F.min("record_line").alias("_header_line"))
    body = records.join(first_record, "file_name").where(
        (F.col("record_line") != F.col("_header_line")) & (F.col("record") != "")
    )
    parsed = body.withColumn(
        "_fields", F.from_csv(F.col("record"), COMPLAINT_FIELDS, {"escape": '"'})
    )
    def nullable(name: str) -> Column:
        return F.nullif(F.col(f"_fields.{name}"), F.lit(""))

    return parsed.select(
        "file_name",
        F.col("record_line").alias("line_no"),
        nullable("received").alias("received"),
        nullable("product").alias("product"),
        nullable("narrative").alias("narrative"),
    )


def comma_split_complaints(lines: DataFrame, line_col: str) -> DataFrame:
    """Complaint lines split at every comma, quotes ignored.

    Keeps lines with at least three fields, a first field starting ``201`` and
    a non-empty third field.  Adds ``received``, the label (field 2) and the text
    (field 3), both lower-cased; the text therefore stops at its first comma.
    """
    split = lines.withColumn("_f", split_fields(line_col))
    kept = split.where(
        (F.size("_f") >= 3)
        & F.get(F.col("_f"), 0).startswith("201")
        & (F.get(F.col("_f"), 2) != "")
    )
    return kept.withColumns({
        "received": F.get(F.col("_f"), 0),
        "label": F.lower(F.get(F.col("_f"), 1)),
        "text": F.lower(F.get(F.col("_f"), 2)),
    }).drop("_f")


def raw_complaint_fields(lines: DataFrame) -> DataFrame:
    """The landed complaint lines, split by :func:`comma_split_complaints`."""
    complaint_lines = lines.where(F.col("file_name").startswith(COMPLAINT_FILE_PREFIX))
    return comma_split_complaints(complaint_lines, "raw_line").select(
        "file_name", "line_no", "received", "label", "text"
    )
