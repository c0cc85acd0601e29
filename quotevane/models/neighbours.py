"""Find the train periods whose cross-sectional volatility is most similar to each test period's.

Each period is a vector with one volatility per stock. The approximate nearest neighbour search
clusters train periods into k-means cells, and each test period probes only its nearest cells. The
required search depth depends on the data, so it is calibrated by running an exact search on a small
pilot sample of test periods. All test periods, including the pilot, are then searched to that depth.
"""

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotevane.functions.records import make_struct
from quotevane.operators import tiles
from quotevane.operators.joins import id_in, join_lookup, union_all, union_tagged
from quotevane.runtime import checkpoint, create_small_dataframe
from quotevane.schemas import PERIOD_KEY, STOCK_KEY

logger = logging.getLogger(__name__)

# Maximum volatility values on each side (train or test) of a tile. Reduces the periods per tile
# when the number of stocks is very large.
_MAX_TILE_VALUES = 2_000_000
_RESULT_SCHEMA = (
    "time_id long, neighbor_rank int, neighbor_time_id long, distance double"
)


@dataclass(frozen=True)
class SearchParams:
    """Parameters for the approximate nearest neighbour search.

    ``count`` is the number of neighbours to return. ``recall`` is the fraction of the pilot
    sample's exact neighbours that the search depth must cover. Each task compares about
    ``tile_periods`` test periods with the same number of train periods.
    """

    count: int = 5
    recall: float = 0.95
    pilot_periods: int = 256
    tile_periods: int = 1_024
    seed: int = 42


DEFAULT_SEARCH_PARAMS = SearchParams()


def find_similar_periods(
    train_volatilities: DataFrame,
    test_volatilities: DataFrame,
    params: SearchParams = DEFAULT_SEARCH_PARAMS,
) -> DataFrame:
    """Return the nearest train periods for each test period, with exact Euclidean distances.

    Only stocks with a train volatility are used. Missing values are imputed with the stock's mean.
    """
    combined = union_tagged(
        "split", {"train": train_volatilities, "test": test_volatilities}
    )
    buckets = checkpoint(combined)
    means = (
        buckets.where(~_is_test())
        .groupBy(*STOCK_KEY)
        .agg(F.avg("volatility").alias("mean"))
    )
    max_tile_periods = math.ceil(_MAX_TILE_VALUES / max(1, means.count()))
    params = replace(params, tile_periods=min(params.tile_periods, max_tile_periods))

    periods = checkpoint(_build_period_vectors(buckets, means))
    train = periods.where(~_is_test())
    test = periods.where(_is_test())
    if train.isEmpty() or test.isEmpty():
        return create_small_dataframe(periods.sparkSession, [], _RESULT_SCHEMA)
    neighbours = _search_nearest_cells(
        _drop_excess_duplicates(train, params.count), test, params
    )
    return neighbours.select(
        *PERIOD_KEY, "neighbor_rank", "neighbor_time_id", "distance"
    )


def _is_test() -> Column:
    return F.col("split") == "test"


def _build_period_vectors(buckets: DataFrame, means: DataFrame) -> DataFrame:
    """Build a sparse vector per period: ``stocks`` and ``deviations`` from their train means."""
    deviation = F.col("volatility") - F.col("mean")
    entry = F.when(
        deviation.isNotNull(),
        make_struct(stocks=F.col("stock_id"), deviations=deviation),
    )
    return (
        join_lookup(buckets, means, STOCK_KEY)
        .groupBy("split", *PERIOD_KEY)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select("split", *PERIOD_KEY, "entries.stocks", "entries.deviations")
    )


def _drop_excess_duplicates(train: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` periods with identical vectors, e.g. from a closed market.

    Further duplicates can never rank among the ``k`` nearest neighbours.
    """
    vector_window = Window.partitionBy("stocks", "deviations").orderBy(*PERIOD_KEY)
    numbered = train.withColumn("turn", F.row_number().over(vector_window))
    return numbered.where(F.col("turn") <= k).drop("turn")


def _signature() -> Column:
    signature_udf = F.pandas_udf(tiles.signatures, "array<double>")
    return signature_udf(
        F.transform("stocks", lambda stock: F.xxhash64(stock)), "deviations"
    )


def _search_nearest_cells(
    train: DataFrame, test: DataFrame, params: SearchParams
) -> DataFrame:
    train = checkpoint(train.withColumn("signature", array_to_vector(_signature())))
    # Use about sqrt(n) cells. Each centroid takes 1 kB regardless of the number of stocks.
    kmeans_model = KMeans(
        featuresCol="signature",
        predictionCol="cell",
        k=math.isqrt(train.count()) + 1,
        maxIter=10,
        solver="row",
        seed=params.seed,
    ).fit(train)
    centroids = np.array(kmeans_model.clusterCenters())
    cell_sizes = np.array(kmeans_model.summary.clusterSizes[: len(centroids)])
    train = checkpoint(kmeans_model.transform(train).drop("signature"))

    def search_to_depth(max_depth: int, queries: DataFrame) -> DataFrame:
        @F.pandas_udf(tiles.CELL_PROBES_SCHEMA)
        def select_probes(signatures: pd.Series) -> pd.DataFrame:
            return tiles.select_cells_to_probe(
                signatures, centroids, cell_sizes, max_depth
            )

        probes = queries.withColumn("visits", select_probes(_signature())).select(
            *queries.columns, F.inline(F.arrays_zip("visits.cell", "visits.depth"))
        )
        return _search(union_all([train, probes]), params)

    pilot_ids = (
        test.select(*PERIOD_KEY)
        .orderBy(F.xxhash64(*PERIOD_KEY))
        .take(params.pilot_periods)
    )
    in_pilot = id_in("time_id", [row.time_id for row in pilot_ids])
    exact_neighbours = search_to_depth(cell_sizes.sum(), test.where(in_pilot))
    required_depth = exact_neighbours.agg(F.percentile("depth", params.recall)).first()[
        0
    ]
    # The lower bound ensures every query gets enough neighbours even if its nearest cells are small.
    max_depth = max(math.ceil(required_depth), params.count - 1)
    logger.info(
        "Searching the nearest %d of %d train periods", max_depth, cell_sizes.sum()
    )
    return search_to_depth(max_depth, test)


def _search(periods: DataFrame, params: SearchParams) -> DataFrame:
    """Rank the train periods in each test period's probed cells and keep the nearest.

    Within a cell, test periods are hash-partitioned into batches and train periods into blocks.
    Each (batch, block) pair is processed separately, so a skewed cell cannot overload one task.
    """
    partition_counts = periods.groupBy("cell").agg(
        F.ceil(F.count_if(_is_test()) / params.tile_periods).alias("n_batches"),
        F.ceil(F.count_if(~_is_test()) / params.tile_periods).alias("n_blocks"),
    )

    def salt_or_replicate(is_salted: Column, count_column: str) -> Column:
        row_salt = F.array(F.pmod(F.xxhash64(*PERIOD_KEY), count_column))
        all_salts = F.sequence(F.lit(0), F.col(count_column) - 1)
        return F.explode(F.when(is_salted, row_salt).otherwise(all_salts))

    # Capture a plain int: unpickling SearchParams would require the package on the executors.
    k = params.count
    candidates = (
        join_lookup(
            periods,
            partition_counts.where(F.least("n_batches", "n_blocks") > 0),
            ["cell"],
            "inner",
        )
        .withColumn("batch", salt_or_replicate(_is_test(), "n_batches"))
        .withColumn("block", salt_or_replicate(~_is_test(), "n_blocks"))
        .groupBy("cell", "batch", "block")
        .applyInPandas(
            lambda tile: tiles.find_nearest_periods(tile, k), tiles.NEIGHBOURS_SCHEMA
        )
    )
    distance_window = Window.partitionBy(*PERIOD_KEY).orderBy(
        "distance", "neighbor_time_id"
    )
    ranked = candidates.withColumn(
        "neighbor_rank", F.row_number().over(distance_window)
    )
    return ranked.where(F.col("neighbor_rank") <= k)
