"""Top-k search in which every query must be compared with every block of candidates.

Each task holds one candidate block and streams the queries from shared storage, so neither side is
replicated through a shuffle once per block of the other. Candidates are processed in rounds (waves)
that grow eightfold. Each wave uses the k-th best score so far as a pruning threshold, so it adds
only a few pairs per query regardless of its block count. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotevane.llm import task_files
from quotevane.llm.tasks import Batches, Columns, map_partitions
from quotevane.runtime import checkpoint, create_small_dataframe

_WAVE_GROWTH_FACTOR = 8
_MIN_TASK_ROWS = 1_000


def top_k_in_waves(
    queries: DataFrame,
    waves: Iterable[DataFrame],
    search: Callable[[str, Batches], Iterable[Columns]],
    k: int,
    score_type: str,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id, rank, vec_id, score``.

    Both sides are keyed by ``vec_id``, and ties go to the smaller id. ``score_type`` is the SQL
    type of the scores. ``search`` takes the path of the shared queries and a task's candidates, and
    yields ``query_id, vec_id, score``. A query that already has ``k`` matches includes the score
    and id of its k-th match as ``kth`` and ``kth_id``.
    """
    schema = f"query_id long, vec_id long, score {score_type}"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = create_small_dataframe(queries.sparkSession, [], f"{schema}, rank int")
    for wave in waves:
        thresholds = (
            top_k.filter(F.col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "kth_id", "kth")
        )
        queries_path = task_files.share(
            queries.join(thresholds, "vec_id", "left"), by="vec_id"
        )
        matches = map_partitions(wave, partial(search, queries_path), schema)
        ranked = top_k.drop("rank").unionByName(matches).withColumn("rank", rank)
        top_k = checkpoint(ranked.filter(F.col("rank") <= k))
    return top_k.select("query_id", "rank", "vec_id", "score")


def split_into_waves(
    df: DataFrame, n_rows: int, first_size: int, block_rows: int
) -> Iterator[DataFrame]:
    """Split ``n_rows`` materialised rows by hash into growing waves, partitioned into blocks."""
    bucket = F.pmod(F.xxhash64("vec_id"), max(1, n_rows))
    start = 0
    size = first_size
    while start < n_rows:
        end = min(n_rows, start + size)
        yield repartition_by_block_size(
            df.filter(bucket.between(start, end - 1)), end - start, block_rows
        )
        start, size = end, size * _WAVE_GROWTH_FACTOR


def repartition_by_block_size(df: DataFrame, n_rows: int, block_rows: int) -> DataFrame:
    """Repartition to about ``block_rows`` rows per partition, or fewer if cores would be idle."""
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS
    )
    return df.repartition(max(1, min_tasks, math.ceil(n_rows / block_rows)))
