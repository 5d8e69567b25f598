"""Token files: encoded documents in independent, checksummed Zstandard frames.

Documents are sorted by id over the whole corpus.  Each task encodes its range
of ids and writes one seekable file (see ``framed``): frames of whole documents
as little-endian ids, then the seek table.  An index table has one row per
document with its file, frame and place inside the frame, so a reader
decompresses only the frames of the documents it wants.

A task that is run again writes another file under a new name, and only the
files of successful tasks reach the index, so lost executors leave no gaps and
no repeated documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import read_documents
from hackney.llm.encoding import TextEncoder
from hackney.llm.framed import FrameSource, FrameWriter
from hackney.session import run_dir

IDS_PER_FRAME = 1 << 20
END_ID = 0
INDEX_SCHEMA = (
    "doc_id long, file string, part int, id_bytes int, frame int, "
    "first long, n_tokens long, before long"
)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    ids_per_frame: int = IDS_PER_FRAME,
) -> DataFrame:
    """Write all of ``docs`` (``doc_id``, ``text``) below ``folder``; return the index.

    Every document ends in ``end_id``, so a null or empty text is that one id.
    Files follow ascending ``doc_id`` (nulls first; repeated ids are kept, in any
    order).  A frame holds whole documents and closes at ``ids_per_frame`` ids,
    so a longer document has a frame of its own.  Other columns are ignored.  An
    empty table gives an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        width = encoder.dtype.itemsize
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens/part-{part:06d}-{uuid.uuid4().hex[:12]}.zst"
        writer, before, held, held_ids = None, 0, [], 0
        places: list[tuple] = []

        def close_frame() -> Iterator[pa.RecordBatch]:
            nonlocal held, held_ids, places
            frame = writer.write_frame(b"".join(held))
            rows = [(d, path, part, width, frame, first, n, b) for d, first, n, b in places]
            held, held_ids, places = [], 0, []
            yield to_batch(rows, INDEX_COLUMNS)

        for batch in batches:
            writer = writer or FrameWriter(path)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                count = len(ids) // width
                if held and held_ids + count > ids_per_frame:
                    yield from close_frame()
                places.append((doc_id, held_ids, count, before))
                held.append(ids)
                held_ids += count
                before += count
        if held:
            yield from close_frame()
        if writer:
            writer.close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


INDEX_COLUMNS = pa.schema(
    [("doc_id", pa.int64()), ("file", pa.string()), ("part", pa.int32()),
     ("id_bytes", pa.int32()), ("frame", pa.int32()), ("first", pa.int64()),
     ("n_tokens", pa.int64()), ("before", pa.int64())]
)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, schema.types)], schema=schema
    )


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all documents before each one.

    Only one total per file meets in a single task, and that table of at most
    one row per write task is what is broadcast.
    """
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    return index.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("before"))


def read_token_files(
    index: DataFrame,
    values: Callable[[np.ndarray], tuple],
    value_schema: str,
    value_types: list[pa.DataType],
) -> DataFrame:
    """Read documents back from their frames: ``doc_id``, ``start`` and ``values(ids)``.

    ``index`` may be filtered to the wanted documents; only their frames are
    read.  Frames are checked against the seek table and spread over all tasks.
    """
    names = [field.split()[0] for field in value_schema.split(",")]
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), *zip(names, value_types)]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = FrameSource()
        for batch in batches:
            for row in range(batch.num_rows):
                file, frame, width, documents = (c[row].as_py() for c in batch.columns)
                ids = np.frombuffer(source.read_frame(file, frame), dtype=f"<u{width}")
                yield to_batch(
                    [(d["doc_id"], d["start"], *values(ids[d["first"]: d["first"] + d["n_tokens"]]))
                     for d in documents],
                    schema,
                )
        source.close()

    frames = with_starts(index).groupBy("file", "frame", "id_bytes").agg(
        F.collect_list(F.struct("doc_id", "start", "first", "n_tokens")).alias("documents")
    )
    frames = frames.select("file", "frame", "id_bytes", "documents")
    return frames.mapInArrow(read, f"doc_id long, start long, {value_schema}")


def read_token_ids(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and the documents' ids, end id included."""
    return read_token_files(
        index, lambda ids: (ids.astype("int64"),), "token_ids array<long>", [pa.list_(pa.int64())]
    )


def token_digests(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as 32-bit integers."""

    def digest(ids: np.ndarray) -> tuple[int, int]:
        return len(ids), zlib.crc32(ids.astype("<u4").tobytes())

    return read_token_files(
        index, digest, "n_tokens long, ids_crc32 long", [pa.int64(), pa.int64()]
    )


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into token files and return what the files hold."""
    folder = run_dir(spark, "token-files")
    index = write_token_files(read_documents(spark, tables_dir), folder, default_tokenizer())
    return token_digests(index)
