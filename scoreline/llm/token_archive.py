"""A corpus as compressed token files in document order.

Documents are sorted over the cluster; each task writes one file of rANS segments,
each with an index of its documents. A small catalogue lists the segments, so any
number of tasks can read them back at once.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.llm.ans import decode_segment, encode_segment
from scoreline.llm.files import new_file, read_range
from scoreline.llm.textbatch import binary_runs, slices, starts_of, texts_of
from scoreline.llm.tokenize import append_id, text_tokenizer
from scoreline.session import ship_package

SEGMENT_IDS = 1 << 22
CATALOGUE = "file string, part int, start long, size long, ids_before long, n_ids long, n_docs long"


def pack_segment(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """An index of documents (an Arrow stream of id and number of ids), then the ids."""
    sink = pa.BufferOutputStream()
    index = pa.RecordBatch.from_arrays([doc_ids, pa.array(counts)], names=["id", "n"])
    with pa.ipc.new_stream(sink, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(index)
    head = sink.getvalue().to_pybytes()
    return struct.pack("<Q", len(head)) + head + encode_segment(ids)


def unpack_segment(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    size, = struct.unpack_from("<Q", data)
    index = pa.ipc.open_stream(data[8 : 8 + size]).read_all().combine_chunks()
    counts = index.column("n").to_numpy()
    ids = decode_segment(data[8 + size :])
    if counts.sum() != len(ids):
        raise ValueError("index and ids of a token segment disagree")
    return index.column("id").combine_chunks(), counts, ids


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents to ``folder`` in ascending order of ``id_col``
    (nulls first, equal ids by text) and return the catalogue of segments.

    Each document ends with ``end_id``, which is all that a null or empty text has.
    Repeated rows are written as often as they come. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = [f.split(" ")[0] for f in CATALOGUE.split(", ")]

    def run(batches):
        part = TaskContext.get().partitionId()
        name, rows, held, size, before = f"{folder}/part-{part:06d}.tokens", [], [], 0, 0

        def flush(out):
            doc_ids = pa.concat_arrays([h[0] for h in held])
            counts, ids = (np.concatenate([h[k] for h in held]) for k in (1, 2))
            start = out.tell()
            out.write(pack_segment(doc_ids, counts, ids))
            rows.append((name, part, start, out.tell() - start, before, len(ids), len(counts)))
            held.clear()
            return len(ids)

        first = next(batches, None)
        if first is None:
            return
        with new_file(name) as out:
            for batch in (b for group in ([first], batches) for b in group):
                for piece in slices(batch, text_col):
                    ids, counts = append_id(*text_tokenizer(tokenizer_path).encode(texts_of(piece, text_col)), end_id)
                    held.append((piece.column(id_col), counts, ids))
                    size += len(ids)
                    if size >= SEGMENT_IDS:
                        before, size = before + flush(out), 0
            if held:
                flush(out)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if n == "file" else pa.int32() if n == "part" else pa.int64())
             for n, c in zip(names, zip(*rows))], names=names)

    ordered = (docs.select(docs[id_col], docs[text_col])
               .repartitionByRange(F.col(id_col), F.xxhash64(text_col)).sortWithinPartitions(id_col, text_col))
    ordered.mapInArrow(run, CATALOGUE).write.parquet(f"{folder}/catalogue")
    return spark.read.schema(CATALOGUE).parquet(f"{folder}/catalogue")


def read_tokens(spark: SparkSession, folder: str, id_type: T.DataType = T.LongType(), id_col: str = "doc_id") -> DataFrame:
    """Documents of a token archive: their id, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit)."""
    ship_package(spark)
    catalogue = spark.read.schema(CATALOGUE).parquet(f"{folder}/catalogue")
    # One row per file: what the files before it hold.
    files = (catalogue.groupBy("part").agg(F.sum("n_ids").alias("total"))
             .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base")))
    segments = catalogue.join(files, "part").select("file", "start", "size", (F.col("base") + F.col("ids_before")).alias("base"))
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())])

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, counts, ids = unpack_segment(read_range(row["file"], row["start"], row["size"]))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(row["base"] + starts_of(counts)), pa.array(counts), binary_runs(ids, counts)],
                    names=schema.names)

    # Dealt out evenly, because a task decodes tens of megabytes from each small row.
    return segments.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(run, schema)
