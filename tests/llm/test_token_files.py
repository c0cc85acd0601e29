"""Tests that token files store the tokenizer's exact ids and support zero-copy random access."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from quotevane.llm import queries
from quotevane.llm.token_files import (
    SequenceFormat,
    read_sequence,
    read_token_files,
    write_token_files,
)
from tests.compare import run_sql
from tests.llm.made_up import DOCUMENTS_WITH_IDS, EDGE_CASE_DOCUMENTS, documents
from tests.settings import TIGHT_LIMITS, settings


@pytest.fixture(scope="module", params=[2, 70_000], ids=["16 bits", "32 bits"])
def written(request, spark, encode, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    seq_format = SequenceFormat(end_id=request.param, length=64, sequences_per_batch=50)
    with settings(spark, TIGHT_LIMITS):
        df = documents(spark, reversed(EDGE_CASE_DOCUMENTS))
        manifest_df = write_token_files(
            df, str(output_dir), queries.default_tokenizer_path(), seq_format
        )
    expected_ids = [
        [*encode(text), seq_format.end_id] for _, text in DOCUMENTS_WITH_IDS
    ]
    return output_dir, manifest_df.orderBy("first_sequence").collect(), expected_ids


def test_edge_case_documents_round_trip_and_files_not_in_manifest_are_ignored(
    spark, written
):
    output_dir, _, expected_ids = written
    (output_dir / "left by a lost executor.arrows").write_bytes(b"cut short")
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in DOCUMENTS_WITH_IDS]
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in rows
    ] == expected_ids
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected_ids[:-1]))]


def test_skewed_doc_id_is_spread_across_files_in_order(spark, tmp_path, encode):
    texts = [
        (9, "last"),
        *((5, text) for text in ["b", "b", "b", "a"] * 50),
        (1, "first"),
    ]
    df = documents(spark, texts)
    seq_format = SequenceFormat(end_id=2)
    with settings(spark, TIGHT_LIMITS):
        manifest_df = write_token_files(
            df, str(tmp_path), queries.default_tokenizer_path(), seq_format
        )
    token_counts = [file.n_tokens for file in manifest_df.collect()]
    assert max(token_counts) < sum(token_counts) / 3
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ] == [(doc_id, [*encode(text), 2]) for doc_id, text in sorted(texts)]


def test_read_sequence_is_zero_copy(written):
    _, manifest, expected_ids = written
    allocated_before = pa.total_allocated_bytes()
    sequences = [
        read_sequence(file, i) for file in manifest for i in range(file.n_sequences)
    ]
    assert pa.total_allocated_bytes() <= allocated_before and len(manifest) > 1
    assert {(len(values), len(mask)) for values, mask in sequences} == {(64, 64)}
    unmasked = [
        values[mask.to_numpy(zero_copy_only=False)] for values, mask in sequences
    ]
    assert np.concatenate(unmasked).tolist() == sum(expected_ids, [])
    with pytest.raises(IndexError):
        read_sequence(manifest[0], manifest[0].n_sequences)


def test_files_are_standard_arrow_ipc_streams(written):
    output_dir, manifest, expected_ids = written
    with pa.ipc.open_stream(output_dir / manifest[0].path.rpartition("/")[2]) as stream:
        id_type = pa.uint16() if expected_ids[0][-1] == 2 else pa.uint32()
        assert stream.schema.types[:2] == [
            pa.list_(id_type, 64),
            pa.list_(pa.bool_(), 64),
        ]
        assert stream.read_all().num_rows == manifest[0].n_sequences


def test_empty_input_writes_no_token_files_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        queries.default_tokenizer_path(),
        SequenceFormat(2),
    )
    assert write_token_files(*args).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_round_trip_query_matches_tokenizer(spark, small_dir, encode):
    expected, start = [], 0
    for document in run_sql("FROM documents ORDER BY doc_id", small_dir).to_pylist():
        ids = np.array([*encode(document["text"]), 2], "<u4")
        expected.append((document["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_round_trip(spark, small_dir).collect()) == expected
