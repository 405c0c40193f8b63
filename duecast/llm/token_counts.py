"""Document lengths in flat token files by a scan for end-of-document identifiers.

A token file is a plain sequence of fixed-width identifiers without an index; each
document ends with the separator. Files are read in blocks. Every block finds its
separators in one vectorised comparison and hands on only how many it has and where
the last one stands. A running scan over these few numbers tells each block which
document it begins in and where that one began, which joins documents that cross blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecast.session import materialize

#: Bytes of a file that one row holds; a multiple of every identifier width.
BLOCK_BYTES = 4 << 20
#: Bytes of a file that Spark may load as one value; longer files are read in ranges.
WHOLE_BYTES = 128 << 20


def _read_ranges(block_bytes: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                # Arrow knows S3 by one name only.
                store, name = FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path)), safe=":/@"))
                with store.open_input_file(name) as file:
                    content = file.read_at(block_bytes, block * block_bytes)
                yield pa.RecordBatch.from_pydict({"path": pa.array([path]), "block": pa.array([block], pa.int32()), "content": pa.array([content], pa.binary())})

    return read


def read_token_files(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """The files of a folder as blocks (file, block, content), where file is the whole path.

    Files of any length are read. Spark loads those of up to `whole_bytes` as one value,
    from any store that it knows. Longer ones are only listed, and each task reads its own
    byte ranges of them, from the stores that Arrow knows too (local, HDFS, S3, GCS, Azure).
    """
    files = spark.read.format("binaryFile").load(path)
    n = F.ceil(F.col("length") / block_bytes).cast("int")
    block = F.explode(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))).alias("block")
    blocks = files.where(F.col("length") <= whole_bytes).select("path", "content", block).select(
        "path", "block", F.substring("content", F.col("block") * block_bytes + 1, F.lit(block_bytes)).alias("content")
    )
    long = files.where(F.col("length") > whole_bytes).select("path", "length")
    tasks = long.agg(F.sum(F.ceil(F.col("length") / whole_bytes))).first()[0]
    if tasks:
        ranges = long.select("path", block).repartition(int(tasks))
        blocks = blocks.unionByName(ranges.mapInArrow(_read_ranges(block_bytes), "path string, block int, content binary"))
    return blocks.select(F.col("path").alias("file"), "block", "content")


def count_tokens(blocks: DataFrame, end_of_document: int, dtype: str = ">u2") -> DataFrame:
    """Tokens of each document of token files given as blocks (file, block, content).

    Returns file, nth (the document's number in its file, from 0), start (its first token)
    and n_tokens (without the separator). Tokens after the last separator of a file are a
    document too. An empty file has none, and a document may be empty.
    """
    width = np.dtype(dtype).itemsize

    def separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                content = batch.column("content")[k].as_buffer()
                ids = np.frombuffer(content, dtype) if content is not None else np.empty(0, dtype)
                found = np.flatnonzero(ids == end_of_document)
                yield pa.RecordBatch.from_pydict(
                    {"file": batch.column("file").slice(k, 1), "block": batch.column("block").slice(k, 1).cast(pa.int32()), "size": pa.array([len(ids)], pa.int64()),
                     "found": pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found, pa.int64()))}
                )

    if width not in (1, 2, 4, 8):
        raise ValueError("identifiers take 1, 2, 4 or 8 bytes")
    scanned = materialize(blocks.select("file", "block", "content").mapInArrow(separators, "file string, block int, size bigint, found array<bigint>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = scanned.select("file", "block", "size", F.size("found").alias("n"), F.get("found", F.size("found") - 1).alias("last")).withColumn(
        "offset", F.coalesce(F.sum("size").over(before), F.lit(0))
    )
    carried = placed.select(
        "file", "block", "size", "offset",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("nth"),
        F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(before), F.lit(0)).alias("begun"),
        F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull().alias("ends"),
    )
    # The end of a file closes a document that has tokens but no separator.
    tail = F.when(F.col("ends") & (F.coalesce(F.get("found", F.size("found") - 1), F.lit(-1)) < F.col("size") - 1), F.array("size")).otherwise(F.array().cast("array<bigint>"))
    ends = scanned.drop("size").join(carried, ["file", "block"]).select("file", "nth", "begun", "offset", F.concat("found", tail).alias("ends"))
    each = ends.select("file", "nth", "begun", "offset", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("begun")).otherwise(F.col("offset") + F.get("ends", F.col("k") - 1) + 1)
    return each.select("file", (F.col("nth") + F.col("k")).alias("nth"), start.alias("start"), (F.col("offset") + F.col("end") - start).alias("n_tokens"))
