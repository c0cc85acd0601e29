"""Least-squares decomposition of log labels into stock and period fixed effects.

Given the stock effects, the optimal period effect is the period's mean residual. Substituting it
leaves one linear equation per stock, solved by the conjugate gradient method. Each iteration is
one pass over the labels, a dense panel needs only a few, and unlike iterative demeaning the method
does not stall when stocks share few periods. All vectors stay distributed, and the labels are
shuffled only once across all iterations.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.operators.aggregates import with_group_statistics
from quotevane.operators.groups import Groups, find_groups
from quotevane.operators.joins import join_lookup, union_all
from quotevane.runtime import checkpoint
from quotevane.schemas import BUCKET_KEY, PERIOD_KEY, STOCK_KEY

# Labels split into regular and hot (skewed) periods, each paired with its groups.
_Panel = list[tuple[DataFrame, Groups]]

_LABELS_PER_TASK = 1_000_000


def fit_stock_and_period_effects(
    targets: DataFrame, tolerance: float = 1e-9, max_steps: int = 2_000
) -> DataFrame:
    """Return the deduplicated positive labels with stock effects, period effects and fitted values.

    The mean log residual is zero for every period and within ``tolerance`` for every stock.
    """
    positive_df = targets.filter(F.col("target") > 0).dropDuplicates(BUCKET_KEY)
    labels = checkpoint(positive_df.withColumn("log_target", F.log("target")))
    periods = find_groups(labels, PERIOD_KEY)
    with _cache_partitioned_by_period(labels.drop("target"), periods) as panel:
        effects_df = _solve_stock_effects(panel, tolerance, max_steps)
    period_effect = F.avg(F.col("log_target") - F.col("stock_effect"))
    return with_group_statistics(
        join_lookup(labels, effects_df, STOCK_KEY),
        periods,
        {"period_effect": period_effect},
    ).select(
        *BUCKET_KEY,
        "target",
        "stock_effect",
        "period_effect",
        F.exp(F.col("stock_effect") + F.col("period_effect")).alias("fitted"),
    )


@contextmanager
def _cache_partitioned_by_period(
    labels: DataFrame, periods: Groups
) -> Iterator[_Panel]:
    """Partition regular periods by period key and cache them. Hot periods are not repartitioned.

    Unlike a checkpoint, a cache preserves partitioning. Lost partitions are recomputed.
    """
    n_partitions = 1 + labels.count() // _LABELS_PER_TASK
    panel = []
    with ExitStack() as stack:
        for df, groups in periods.split(labels):
            if not groups.all_hot:
                df = (
                    df.repartition(n_partitions, *PERIOD_KEY)
                    .sortWithinPartitions(*PERIOD_KEY)
                    .persist()
                )
                stack.callback(df.unpersist)
            panel.append((df, groups))
        yield panel


def _sum_demeaned_by_stock(panel: _Panel, column: str) -> DataFrame:
    """Return each stock's label count (``n``) and period-demeaned column sum (``excess``)."""
    with_means_df = union_all(
        with_group_statistics(*subset, {"period_mean": F.avg(column)})
        for subset in panel
    )
    return with_means_df.groupBy(*STOCK_KEY).agg(
        F.count("*").alias("n"),
        F.sum(F.col(column) - F.col("period_mean")).alias("excess"),
    )


def _solve_stock_effects(panel: _Panel, tolerance: float, max_steps: int) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    response = F.col("excess")
    mean_residual = residual / F.col("n")
    state_df = checkpoint(
        _sum_demeaned_by_stock(panel, "log_target")
        .withColumnRenamed("excess", "residual")
        .withColumns({"stock_effect": F.lit(0.0), "direction": F.lit(0.0)})
    )
    prev_norm_sq = 1.0
    for _ in range(max_steps):
        norm_sq, max_residual = state_df.agg(
            F.sum(residual * mean_residual), F.max(F.abs(mean_residual))
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state_df.select(*STOCK_KEY, "stock_effect")
        state_df = state_df.withColumn(
            "direction", mean_residual + norm_sq / prev_norm_sq * direction
        )
        state_df = _with_response(state_df, panel)
        step_size = norm_sq / state_df.agg(F.sum(direction * response)).first()[0]
        state_df = state_df.withColumns(
            {
                "stock_effect": F.col("stock_effect") + step_size * direction,
                "residual": residual - step_size * response,
            }
        ).drop("excess")
        prev_norm_sq = norm_sq
    raise RuntimeError(f"the stock effects did not converge in {max_steps} steps")


def _with_response(state_df: DataFrame, panel: _Panel) -> DataFrame:
    """Add ``excess``, the reduction in each stock's residual per unit step along ``direction``."""
    directions_df = checkpoint(state_df.select(*STOCK_KEY, "direction"))
    joined_panel = [
        (join_lookup(labels, directions_df, STOCK_KEY), periods)
        for labels, periods in panel
    ]
    responses_df = _sum_demeaned_by_stock(joined_panel, "direction").select(
        *STOCK_KEY, "excess"
    )
    # Union and aggregate, as a self-join would square Spark's size estimate on every iteration.
    union_df = union_all([state_df, responses_df])
    value_cols = [name for name in union_df.columns if name not in STOCK_KEY]
    return checkpoint(
        union_df.groupBy(*STOCK_KEY).agg(
            *(F.max(name).alias(name) for name in value_cols)
        )
    )
