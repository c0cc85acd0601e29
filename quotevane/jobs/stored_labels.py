"""A persisted label table that ingests revisions from raw CSV batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.operators.label_lines import parse_label_lines
from quotevane.runtime import checkpoint
from quotevane.schemas import BUCKET_KEY
from quotevane.sources.stored import KeyedTable


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected lines with raw text and status, one row per ``line_id``."""
    return KeyedTable(spark, path, ["line_id"])


def parse_and_quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse label lines, quarantine the rejected ones and return all lines with their status."""
    parsed = checkpoint(parse_label_lines(lines))
    rejected = parsed.filter(F.col("status") != "ok").select(*lines.columns, "status")
    quarantine_table(lines.sparkSession, quarantine_path).upsert(rejected)
    return parsed.select("line_id", "file_name", "status", *BUCKET_KEY, "target")


class StoredLabels:
    """One label per bucket, with the ``line_id`` of its revision and its ``origin``.

    The origin is ``kept`` for a label from the initial load, ``replaced`` for a revision of one and
    ``inserted`` for a bucket seen only in later batches. The revision with the highest ``line_id``
    takes precedence, so applying batches is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, f"{folder}/labels", BUCKET_KEY)
        self.quarantine_path = f"{folder}/quarantine"

    def load(self, targets: DataFrame) -> None:
        """Deduplicate and write the labels, unless the initial load has already completed."""
        if not self._table.exists():
            provenance = {"line_id": F.lit(None).cast("long"), "origin": F.lit("kept")}
            self._table.upsert(
                targets.dropDuplicates(BUCKET_KEY).withColumns(provenance)
            )

    def read(self) -> DataFrame:
        """Return the current label of every bucket."""
        return self._table.read()

    def apply_delivery(self, lines: DataFrame) -> None:
        """Upsert the labels parsed from raw CSV lines, and quarantine the rejected lines."""
        revisions = (
            parse_and_quarantine(lines, self.quarantine_path)
            .dropna(subset=["target"])
            .groupBy(*BUCKET_KEY)
            .agg(
                F.max_by("target", "line_id").alias("target"),
                F.max("line_id").alias("line_id"),
            )
        )
        stored = self.read().select(
            *BUCKET_KEY, "origin", F.col("line_id").alias("stored_line_id")
        )
        is_newer = F.isnull("stored_line_id") | (
            F.col("line_id") > F.col("stored_line_id")
        )
        origin = F.when(F.col("origin") != "inserted", "replaced").otherwise("inserted")
        updates = revisions.join(stored, BUCKET_KEY, "left").filter(is_newer)
        self._table.upsert(updates.select(*revisions.columns, origin.alias("origin")))
