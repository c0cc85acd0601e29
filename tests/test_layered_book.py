"""Test late-arriving upserts into a bucketed book against a dict of snapshots keyed by seq."""

import pytest

from quotevane.jobs.layered_book import LayeredBook
from quotevane.operators.features import book_features, summarise_buckets
from quotevane.operators.joins import semi_join
from quotevane.runtime import MAX_BROADCAST_ROWS
from quotevane.schemas import BUCKET_KEY, FEATURES
from quotevane.sources.bucketed import BucketedBook
from tests.compare import assert_same_rows
from tests.made_up import book
from tests.measures import measured
from tests.settings import settings
from tests.stops import get_parquet_mtimes, losing_executors, stopped_at_write

NO_LARGE_BROADCAST = {MAX_BROADCAST_ROWS: 9, "spark.sql.autoBroadcastJoinThreshold": -1}


def ticks(n_rows, n_periods):
    return [(n, n % 3, n % n_periods, n % 600, 1 + n % 11 / 100) for n in range(n_rows)]


def test_upserts_move_rows_and_refill_buckets_across_failures_and_compaction(
    spark, tmp_path
):
    def open_book():
        return LayeredBook(spark, str(tmp_path), max_layers=2)

    initial_rows = [*ticks(90, 7), (90, 0, 50, 1, 1.5), (91, 0, 51, 1, 1.2)]
    batches = [
        # The only snapshot in bucket (0, 50) moves to a new stock; a later batch refills the bucket.
        [
            (90, 9, 0, 5, 1.1),
            (3, 0, 3, 7, None),
            (3, 0, 3, 7, None),
            (100, 1, 1, 2, 1.3),
        ],
        [(101, 0, 50, 9, 1.4), (100, 2, 2, 2, 1.3)],
        [(90, 1, 6, 5, 1.6)],
    ]
    open_book().load(book(spark, *initial_rows, initial_rows[3], initial_rows[4]))
    expected = {row[0]: row for row in initial_rows}
    initial_mtimes = get_parquet_mtimes(tmp_path)
    n_layers = []
    with stopped_at_write(2):
        open_book().upsert(book(spark, *batches[0]))
    assert open_book().read().count() == len(initial_rows) + 2

    for batch in batches:
        with losing_executors(spark):
            open_book().upsert(book(spark, *batch))
        expected |= {row[0]: row for row in batch}
        merged_df = book(spark, *expected.values())
        assert_same_rows(
            open_book().read(), merged_df.union(book(spark, initial_rows[4]))
        )
        assert_same_rows(
            open_book().features().select(*BUCKET_KEY, *FEATURES),
            book_features(merged_df),
        )
        n_layers.append(len(open_book().layers()))
    assert n_layers == [2, 3, 2]

    final_mtimes = get_parquet_mtimes(tmp_path)
    for noop_batch in batches[-1], []:
        open_book().upsert(book(spark, *noop_batch))
    assert (
        initial_mtimes.items()
        <= final_mtimes.items()
        == get_parquet_mtimes(tmp_path).items()
    )


@pytest.mark.parametrize(
    "limits", [{}, NO_LARGE_BROADCAST], ids=["small", "too large to send"]
)
def test_upsert_shuffles_only_affected_buckets(spark, tmp_path, limits):
    rows = ticks(60_000, 200)
    layered_book = LayeredBook(spark, str(tmp_path))
    layered_book.load(book(spark, *rows))
    with settings(spark, limits):
        with measured(spark) as upsert_metrics:
            layered_book.upsert(book(spark, *((*row[:4], 2.0) for row in rows[:12])))
        with measured(spark) as summary_metrics:
            summaries = layered_book.per_bucket(summarise_buckets).collect()
    layer = BucketedBook(spark, str(tmp_path / "layers" / layered_book.layers()[-1]))
    assert (
        layer.read().count() == 1_200
        and [row.n_snapshots for row in summaries] == [100] * 600
    )
    assert (
        upsert_metrics.shuffled_rows < 5 * 1_200 and summary_metrics.shuffled_rows < 700
    )


def test_semi_join_with_large_key_set_returns_matches_with_bounded_shuffle(spark):
    df = spark.range(50_000).selectExpr(
        "id % 100 AS a", "nullif(id DIV 100, 0) AS b", "id `c.d`"
    )
    keys_df = df.filter("`c.d` % 997 = 0")
    with settings(spark, NO_LARGE_BROADCAST), measured(spark) as metrics:
        matched = semi_join(df, keys_df.union(keys_df), ["a", "b"]).toArrow()
    assert_same_rows(matched, keys_df.filter("b IS NOT NULL"))
    assert metrics.shuffled_rows < 1_000


def test_upsert_before_initial_load_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no book has been loaded"):
        LayeredBook(spark, str(tmp_path)).upsert(book(spark, *ticks(1, 1)))
