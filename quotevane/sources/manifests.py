"""Detect input changes using file manifests that are compared on the cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(
    spark: SparkSession, path: str, hash_contents: bool = False
) -> DataFrame:
    """Return the ``path``, ``n_bytes`` and ``version`` of each data file at or below ``path``.

    The version is the modification time, so no file is opened. ``hash_contents`` adds a hash of
    each whole file, for file systems or copy tools that preserve the timestamp of a replaced file.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    version_parts = [
        F.unix_millis("modificationTime"),
        *([F.md5("content")] if hash_contents else []),
    ]
    version = F.concat_ws("-", *version_parts).alias("version")
    return files_df.select("path", F.col("length").alias("n_bytes"), version)


def compute_table_fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent fingerprint of a table's rows."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    n_rows, hash_sum = (
        df.select(row_hash.alias("digest")).agg(F.count("*"), F.sum("digest")).first()
    )
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
