"""Store validated ticks, separating valid rows from quarantined ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.sources.stored import StoredTable


class ValidatedTicks:
    """The partitions ``verdict=sound`` and ``verdict=quarantine``, written in a single pass.

    A single write keeps the partitions consistent: every ``seq`` is in exactly one of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, partition_by=["verdict"])

    def store(self, validated: DataFrame) -> None:
        """Overwrite the table with already deduplicated ticks; invalid ones have a ``reason``."""
        verdict = F.when(F.isnull("reason"), "sound").otherwise("quarantine")
        self._table.replace(validated.withColumn("verdict", verdict))

    def sound(self) -> DataFrame:
        """Return the deduplicated ticks that passed validation."""
        return self._with_verdict("sound").drop("reason", "copies")

    def quarantined(self) -> DataFrame:
        """Return the invalid ticks as received, with their ``reason`` and any ``copies`` count."""
        return self._with_verdict("quarantine")

    def _with_verdict(self, verdict: str) -> DataFrame:
        return self._table.read().filter(F.col("verdict") == verdict).drop("verdict")
