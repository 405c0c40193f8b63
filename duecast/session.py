"""Session helpers: where jobs keep the tables they write.

Written tables live under the shared folder the cluster names in
`spark.checkpoint.dir`. Only a local session without that setting gets a fresh
scratch folder of its own, and it is registered as the session's checkpoint
directory so that `DataFrame.checkpoint()` uses it too.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="duecast-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables under the shared root."""
    return "/".join([shared_root(spark), "duecast", *parts])


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A written Parquet table, or None when nothing has been written there yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def write_partitions(
    df: DataFrame, path: str, partition: str, mode: str = "overwrite", keep_others: bool = True
) -> None:
    """Write `df` partitioned by one column; an overwrite replaces the partitions present in `df`.

    Without `keep_others` it replaces the whole table. Rows are first brought together by
    partition, in pieces of even size, so a partition has few files and a large one
    still has many writers.
    """
    (
        df.hint("rebalance", partition)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(partition)
        .parquet(path)
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor only costs a
    re-read), but computes the frame a single time and stores it columnar, so later
    plans read only the columns they use.
    """
    import uuid

    spark = df.sparkSession
    path = work_dir(spark, "stages", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def input_version(spark: SparkSession, *paths: str) -> str:
    """A short name for the files under some paths: it changes when a file is added, removed or rewritten."""
    from pyspark.sql import functions as F

    files = None
    for path in paths:
        # Only the listing is read, never the contents.
        part = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        part = part.select("path", "length", "modificationTime")
        files = part if files is None else files.unionByName(part)
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).head()
    return f"{row[0]}-{(row[1] or 0) & (2**64 - 1):016x}"
