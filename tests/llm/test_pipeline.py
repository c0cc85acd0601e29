"""Tests that the five pipeline stages run in order and survive interruptions and executor loss."""

import shutil
import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotevane.llm import queries
from quotevane.llm.token_files import read_sequence
from quotevane.sources.stored import StoredTable
from tests.compare import run_sql
from tests.llm.brute_force import (
    assert_exact_cover,
    brute_force_clusters,
    plain_fingerprint,
)
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents
from tests.stops import get_parquet_mtimes, losing_executors, stopped_at_write


def test_stages_filter_correctly_despite_interruption_and_executor_loss(
    spark, medium_dir, tmp_path, encode
):
    with losing_executors(spark):
        with stopped_at_write(3):
            corpus_pipeline.run(spark, medium_dir, str(tmp_path))
        mtimes_before_resume = get_parquet_mtimes(tmp_path / "toxicity")
        pieces = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    assert get_parquet_mtimes(tmp_path / "toxicity") == mtimes_before_resume

    stage_dfs = [queries.read_table(spark, medium_dir, "documents")]
    stage_dfs += [
        StoredTable(spark, f"{tmp_path}/{n}").read()
        for n, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    stage_docs = [dict(df.select("doc_id", "text").collect()) for df in stage_dfs]
    assert all(after.items() < before.items() for before, after in pairwise(stage_docs))
    source, high_quality, non_toxic, deduplicated, decontaminated = stage_docs

    labels = run_sql("FROM labels", medium_dir).to_pandas().set_index("doc_id")
    assert (labels.index.isin(high_quality) == labels["quality"]).mean() > 0.98
    labels = labels[labels.index.isin(high_quality)]
    assert (labels.index.isin(non_toxic) != labels["toxic"]).mean() > 0.93
    clusters = brute_force_clusters(
        list(non_toxic), map(plain_fingerprint, non_toxic.values())
    )
    assert deduplicated.keys() == {cluster_id for *_, cluster_id in clusters}
    benchmark_texts = run_sql("FROM benchmark", medium_dir)["text"].to_pylist()
    assert decontaminated == {
        n: text
        for n, text in deduplicated.items()
        if not any(item in text for item in benchmark_texts)
    }
    assert_exact_cover(pieces, list(decontaminated.items()), encode, 1_024)
    assert len(decontaminated) > 0.6 * len(source)

    (file,) = corpus_pipeline.read_token_manifest(spark, str(tmp_path)).collect()
    for piece in pieces:
        ids, mask = read_sequence(file, piece.sequence_id)
        span = slice(piece.offset, piece.offset + piece.length)
        assert zlib.crc32(ids[span].astype("<u4")) == piece.ids_crc32
        assert len(ids) == 1_024 and mask[span].true_count == piece.length


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(EDGE_CASE_DOCUMENTS, {-7, 1, 4, 5, 6, 7, 8, 2**40}), ([], set())],
    ids=["odd", "empty"],
)
def test_only_deduplicates_when_labels_and_benchmark_are_empty(
    spark, small_dir, tmp_path, rows, expected
):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    assert {row.doc_id for row in pieces_df.collect()} == expected

    filtered_df = StoredTable(spark, f"{tmp_path}/work/decontamination").read()
    assert filtered_df.columns == documents(spark, rows).columns
    assert set(filtered_df.collect()) <= set(documents(spark, rows).collect())


def test_rerun_recomputes_only_stages_with_changed_inputs(spark, small_dir, tmp_path):
    def run_pipeline():
        pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").collect()
        stages = (
            StoredTable(spark, f"{tmp_path}/work/{n}")
            for n, _ in corpus_pipeline.STAGES
        )
        return {piece.doc_id for piece in pieces}, [
            stage.latest().number for stage in stages
        ]

    texts = [(1, "the first of two texts"), (2, "quite another line")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copyfile(f"{small_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    empty_labels = pq.read_schema(f"{small_dir}/labels.parquet").empty_table()
    pq.write_table(empty_labels, tmp_path / "labels.parquet")
    assert run_pipeline() == run_pipeline() == ({1, 2}, [0, 0, 0, 0, 0])
    leaked_benchmark = pa.table({"item_id": [0], "text": [texts[0][1]]})
    pq.write_table(leaked_benchmark, tmp_path / "benchmark.parquet")
    assert run_pipeline() == ({2}, [0, 0, 0, 1, 1])
