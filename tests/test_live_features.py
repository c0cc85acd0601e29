"""Test that incremental feature updates match a full rebuild and relink only nearby buckets."""

import random
from unittest.mock import patch

import pytest

from quotevane.jobs import live_features
from quotevane.jobs.live_features import LiveFeatures
from quotevane.operators.features import book_features, link_buckets
from quotevane.schemas import BOOK_SCHEMA
from tests.compare import assert_same_rows
from tests.made_up import table

PERIODS = {
    "scattered": random.Random(1).sample(range(10**9), 300),
    "crowded": [-(2**63), *range(149), *range(2**63 - 150, 2**63)],
}


def snapshots(rng, buckets, null_fraction):
    """Generate one snapshot per bucket, with a fraction of prices and sizes set to null."""

    def generate_snapshot(bucket):
        quote = [
            *(rng.uniform(1, 2) for _ in range(4)),
            *rng.choices(range(1, 999), k=4),
        ]
        quote_with_nulls = (
            None if rng.random() < null_fraction else value for value in quote
        )
        return rng.getrandbits(60), *bucket, 0, *quote_with_nulls

    return {bucket: generate_snapshot(bucket) for bucket in buckets}


def check_update_and_count_relinked(spark, store_dir, existing, upserts, emptied=()):
    """Assert that an update matches a full rebuild and return the number of relinked buckets."""
    job = LiveFeatures(spark, str(store_dir))
    job.load(table(spark, BOOK_SCHEMA, existing.values()))
    affected_keys = table(spark, "stock_id long, time_id long", [*upserts, *emptied])
    with patch.object(live_features, "link_buckets", wraps=link_buckets) as link_spy:
        job.update(table(spark, BOOK_SCHEMA, upserts.values()), affected_keys)
    merged_rows = [
        row for bucket, row in (existing | upserts).items() if bucket not in emptied
    ]
    assert_same_rows(
        job.read(), book_features(table(spark, BOOK_SCHEMA, merged_rows)).toArrow()
    )
    return link_spy.call_args.args[0].count()


@pytest.mark.parametrize("periods", PERIODS.values(), ids=PERIODS)
def test_inserts_updates_and_deletes_match_rebuild_with_null_quotes(
    spark, tmp_path, periods
):
    rng = random.Random(2)
    buckets = rng.sample(
        [(stock, period) for stock in (0, 1) for period in periods], 600
    )
    existing = snapshots(rng, buckets[15:], 0.6)
    upserts = snapshots(rng, buckets[:30], 0.4)
    check_update_and_count_relinked(
        spark, tmp_path, existing, upserts, emptied=buckets[30:40]
    )


def test_update_of_sparse_periods_relinks_few_buckets(spark, tmp_path):
    rng = random.Random(3)
    buckets = [(0, period) for period in rng.sample(range(10**9), 20_050)]
    existing = snapshots(rng, buckets[50:], 0.01)
    upserts = snapshots(rng, buckets[:50], 0.01)
    assert check_update_and_count_relinked(
        spark, tmp_path, existing, upserts
    ) < 20 * len(upserts)
