"""NumPy routines that run on executors over bounded tiles of the period-by-stock panel."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_MOMENTS_SCHEMA = (
    "stock_a long, stock_b long, n long, co_scatter double, "
    "mean_a double, scatter_a double, min_a double, max_a double, "
    "mean_b double, scatter_b double, min_b double, max_b double"
)
CELL_PROBES_SCHEMA = "cell array<int>, depth array<long>"
NEIGHBOURS_SCHEMA = "time_id long, depth long, neighbor_time_id long, distance double"

_SIGNATURE_LENGTH = 128


def pair_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute centred moments for each stock pair over their common periods in the tile.

    If the tile spans two blocks, only pairs with one stock from each block are returned.
    """
    panel = tile.pivot(index="stock_id", columns="time_id", values="volatility")
    stock_ids = panel.index.to_numpy()
    values = panel.to_numpy()
    not_null = panel.notna().to_numpy()
    stock_blocks = tile.groupby("stock_id")[["block", "other_block"]].first()
    blocks, other_blocks = stock_blocks.to_numpy().T

    moments = []
    for i, stock_id in enumerate(stock_ids):
        overlaps = not_null & not_null[i]
        pair_mask = (
            (stock_ids > stock_id) & (blocks == other_blocks[i]) & overlaps.any(axis=1)
        )
        period_mask = overlaps[pair_mask]
        deviations_a, stats_a = _centre(
            np.broadcast_to(values[i], period_mask.shape), period_mask, "a"
        )
        deviations_b, stats_b = _centre(values[pair_mask], period_mask, "b")
        pair_stats = {
            "stock_a": stock_id,
            "stock_b": stock_ids[pair_mask],
            "n": period_mask.sum(axis=1),
            "co_scatter": np.einsum("ij,ij->i", deviations_a, deviations_b),
        }
        moments.append(pd.DataFrame(pair_stats | stats_a | stats_b))
    return pd.concat(moments)


def _centre(
    values: np.ndarray, mask: np.ndarray, suffix: str
) -> tuple[np.ndarray, dict]:
    """Return mean-centred rows and per-row statistics, using only entries where ``mask`` is true."""
    mean = values.sum(axis=1, where=mask) / mask.sum(axis=1)
    deviations = np.where(mask, values - mean[:, None], 0.0)
    return deviations, {
        f"mean_{suffix}": mean,
        f"scatter_{suffix}": np.einsum("ij,ij->i", deviations, deviations),
        f"min_{suffix}": values.min(axis=1, where=mask, initial=np.inf),
        f"max_{suffix}": values.max(axis=1, where=mask, initial=-np.inf),
    }


def signatures(stock_hashes: pd.Series, deviations: pd.Series) -> pd.Series:
    """Project each period to a fixed-length signature that approximately preserves distances.

    Uses signed feature hashing: a stock's hash determines the index and sign of its contribution.
    """
    vectors = np.zeros((len(deviations), _SIGNATURE_LENGTH))
    for vector, hashes, values in zip(vectors, stock_hashes, deviations):
        np.add.at(vector, hashes % _SIGNATURE_LENGTH, np.sign(hashes) * values)
    return pd.Series(list(vectors))


def select_cells_to_probe(
    points: pd.Series, centroids: np.ndarray, cell_sizes: np.ndarray, max_depth: int
) -> pd.DataFrame:
    """Select the cells to probe for each signature, nearest first, up to ``max_depth``.

    A cell's depth is the total size of all nearer cells.
    """
    squared_norms = np.square(centroids).sum(axis=1)
    probes = []
    for point in points:
        cells = np.argsort(squared_norms - 2 * centroids @ point).astype(np.int32)
        depths = np.cumsum(cell_sizes[cells]) - cell_sizes[cells]
        probes.append((cells[depths <= max_depth], depths[depths <= max_depth]))
    return pd.DataFrame(probes, columns=["cell", "depth"])


def find_nearest_periods(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    """Find each test period's ``k`` nearest train periods in the tile, breaking ties by lowest id."""
    tile = tile.sort_values("time_id")
    is_test = (tile["split"] == "test").to_numpy()
    vectors = _to_dense_matrix(tile)
    test_vectors = vectors[is_test]
    train_vectors = vectors[~is_test]
    # Ranking with one matrix product loses precision, so recompute distances for the top k.
    distance_scores = (
        np.square(train_vectors).sum(axis=1) - 2 * test_vectors @ train_vectors.T
    )
    nearest_indices = np.argsort(distance_scores, axis=1, kind="stable")[:, :k]
    queries = tile[is_test].take(
        np.repeat(np.arange(len(test_vectors)), nearest_indices.shape[1])
    )
    return queries[["time_id", "depth"]].assign(
        neighbor_time_id=tile["time_id"].to_numpy()[~is_test][nearest_indices].ravel(),
        distance=np.linalg.norm(
            train_vectors[nearest_indices] - test_vectors[:, None], axis=2
        ).ravel(),
    )


def _to_dense_matrix(periods: pd.DataFrame) -> np.ndarray:
    all_stock_ids = np.unique(np.concatenate(periods["stocks"].tolist()))
    matrix = np.zeros((len(periods), len(all_stock_ids)))
    for row, stock_ids, deviations in zip(
        matrix, periods["stocks"], periods["deviations"]
    ):
        row[np.searchsorted(all_stock_ids, stock_ids)] = deviations
    return matrix
