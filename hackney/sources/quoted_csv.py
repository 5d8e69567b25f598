"""Quoted CSV whose fields may span lines, parsed by many tasks per file.

A field that opens with a double quote runs to the next single one, over line ends if
need be; quotes inside other fields are plain characters.  Whether a quoted field is open
after a line depends on the line alone, or turns the state before it round, or leaves it
as it is.  The state is therefore found from the last line of the first kind and the
number of turns since, both running aggregates in line order, computed per bucket of
lines so that one huge file is spread over many tasks.  Records are then short groups of
lines, parsed by Spark's CSV parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.operators.positions import running_max, running_sum

# The rest of a quoted field up to its closing quote, and a whole field.
QUOTED_REST = r'[^"]*+(?:""[^"]*+)*+"[^,]*+'
FIELD = rf'(?:"{QUOTED_REST}|(?!")[^,]*+)'


def quoted_records(lines: DataFrame, text: Column, bucket: Column) -> DataFrame:
    """Join the lines of each record: ``file_name``, ``record_line`` and ``record``.

    ``lines`` has ``file_name`` and ``line_no``, which orders the lines of a file and may
    have any type; ``bucket`` never falls in that order.  A quote that never closes
    makes the rest of its file one record.
    """
    prepared = lines.select("file_name", "line_no", text.alias("_text")).withColumns({
        "_open_after_closed": ~F.col("_text").rlike(rf"^{FIELD}(?:,{FIELD})*+\z"),
        "_open_after_open": ~F.col("_text").rlike(rf"^{QUOTED_REST}(?:,{FIELD})*+\z"),
    })
    settled = F.col("_open_after_closed") == F.col("_open_after_open")
    turns = (F.col("_open_after_closed") & ~F.col("_open_after_open")).cast("bigint")
    order = [F.col("line_no")]
    counted = running_sum(prepared, ["file_name"], bucket, order, turns, "_turns_before")
    # The state that a settled line leaves, as it would be without the turns before it.
    unturned = (F.col("_open_after_closed").cast("bigint") + F.col("_turns_before")) % 2
    with_state = running_max(
        counted, ["file_name"], bucket, order,
        F.when(settled, F.struct("line_no", unturned.alias("open"))), "_settled", inclusive=False,
    )
    starts = with_state.withColumn(
        "_is_start", (F.coalesce("_settled.open", F.lit(0)) + F.col("_turns_before")) % 2 == 0
    )
    with_record = running_max(
        starts, ["file_name"], bucket, order, F.when(F.col("_is_start"), F.col("line_no")), "record_line"
    )
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "_text")))
    return with_record.groupBy("file_name", "record_line").agg(
        F.array_join(F.transform(ordered, lambda line: line["_text"]), "\n").alias("record")
    )


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the headerless CSV files at ``path``, with every value as it was written.

    Records end in a newline, quotes are doubled, and a large file is read in splits.
    Only null and empty text cannot be told apart.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        # Rows keep their order inside a split, and splits start at rising places.
        F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))
        .alias("line_no"),
        "value",
    )
    records = quoted_records(lines, F.col("value"), F.col("line_no.split")).where("record != ''")
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n"}
    return records.select(F.from_csv("record", columns, options).alias("row")).select("row.*")
