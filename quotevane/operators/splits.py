"""Deterministic holdout and cross-validation splits of labelled rows."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.operators.joins import join_lookup
from quotevane.operators.ordered import add_global_row_number
from quotevane.schemas import BUCKET_KEY, PERIOD_KEY

HOLDOUT_SHARE = 0.2


def ordered_split(
    df: DataFrame,
    holdout_share: float = HOLDOUT_SHARE,
    order: Sequence[str] = BUCKET_KEY,
) -> DataFrame:
    """Add ``row_position`` and ``split``, which is ``holdout`` for the last rows, else ``train``.

    The holdout size is rounded up to whole rows. The default order holds out the last stocks; order
    by ``time_id`` first to hold out periods.
    """
    if not 0 < holdout_share < 1:
        raise ValueError(
            f"the holdout share must lie between 0 and 1, not {holdout_share}"
        )
    numbered_df, n_rows = add_global_row_number(df, order, "row_position")
    # Use exact arithmetic: in floating point, 0.07 * 100 exceeds 7 and would round up to 8.
    n_train = n_rows - math.ceil(Fraction(str(holdout_share)) * n_rows)
    split = F.when(F.col("row_position") <= n_train, "train").otherwise("holdout")
    return numbered_df.select("row_position", *df.columns, split.alias("split"))


def with_period_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Add ``fold``, assigning whole periods to folds round-robin in ``time_id`` order."""
    periods_df, _ = add_global_row_number(
        df.select(*PERIOD_KEY).distinct(), PERIOD_KEY, "turn", distinct=True
    )
    fold = ((F.col("turn") - 1) % n_folds).cast("int")
    return join_lookup(
        df, periods_df.select(*PERIOD_KEY, fold.alias("fold")), PERIOD_KEY
    )
