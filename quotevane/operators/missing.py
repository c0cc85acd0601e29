"""Missing value handling: null within the library, and a sentinel value in model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotevane.functions.numeric import finite_or_null
from quotevane.schemas import FEATURES, MISSING_FEATURE


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so missing values have a single representation."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return (
        df.withColumns({name: finite_or_null(name) for name in float_columns})
        if float_columns
        else df
    )


def fill_missing(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fill missing features with a sentinel that tree models can separate from real values."""
    return df.fillna(MISSING_FEATURE, list(features))
