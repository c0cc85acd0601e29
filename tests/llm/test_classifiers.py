"""Quality and toxicity classifier tests, with held-out accuracy. Insults and spam are synthetic."""

import zlib
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotevane.llm import queries, toxicity
from quotevane.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from quotevane.llm.quality import (
    KernelRidgeConfig,
    fit_quality_model,
    isotonic_fit,
    text_statistics,
)
from quotevane.llm.toxicity import ChainTrainingConfig, fit_chain
from quotevane.llm.words import WordArrays, split_words
from quotevane.operators.joins import prefilter_with_bloom
from quotevane.runtime import MAX_BROADCAST_ROWS
from tests.compare import run_sql
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.made_up import table
from tests.settings import settings


def labels(spark, columns, rows):
    schema = ", ".join(["doc_id long", *(f"{name} int" for name in columns)])
    return with_clashing_columns(table(spark, schema, rows))


def held_out_with_labels(scores_df, data_dir):
    scores = scores_df.toPandas()
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores["doc_id"]
    ]
    assert len(scores) == run_sql("FROM documents", data_dir).num_rows
    assert scores["score"].between(0, 1).all()
    true_labels = run_sql("FROM labels", data_dir).to_pandas()
    return scores[scores["held_out"]].merge(
        true_labels, on="doc_id", suffixes=["_found", ""]
    )


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(1)
    means = rng.random(12)
    weights = rng.integers(1, 9, 12)

    def pool_means(start, last):
        return np.average(means[start : last + 1], weights=weights[start : last + 1])

    minima = [
        [min(pool_means(s, e) for e in range(i, 12)) for s in range(i + 1)]
        for i in range(12)
    ]
    assert isotonic_fit(means, weights) == pytest.approx(list(map(max, minima)))


def test_aggregated_normal_equations_match_gaussian_kernel_ridge(both_paths, spark):
    texts = [
        generate_text(n, 20 + n) if n % 3 else "BUY NOW!!! " * (5 + n)
        for n in range(90)
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(90)]
    config = KernelRidgeConfig(n_features=400)
    docs_df = documents(spark, enumerate(texts))
    labels_df = labels(spark, ["quality"], label_rows * 2)
    model = fit_quality_model(docs_df, labels_df, method=config)

    statistics = np.array([text_statistics(text.encode()) for text in texts])
    design = model.features(statistics)
    y = [label for _, label in label_rows]
    expected = np.linalg.solve(
        design.T @ design + config.penalty * np.eye(401), design.T @ y
    )
    assert model.weights == pytest.approx(expected, abs=1e-9)

    scaled = (statistics - model.features.mean) / model.features.scale
    kernel = np.exp(
        -np.square(scaled[:, None] - scaled).sum(axis=2) / 2 / config.bandwidth**2
    )
    assert np.abs(design[:, :-1] @ design[:, :-1].T - kernel).max() < 0.15
    scores = dict(docs_df.select("doc_id", model.score()).collect())
    assert [round(scores[n]) for n in range(90)] == y


def test_calibrated_scores_match_dense_reference(spark):
    rng = np.random.default_rng(3)
    spam_counts = rng.integers(0, 40, 80)
    texts = [
        f"{generate_text(n, 40)}{' BUY!!!' * count}"
        for n, count in enumerate(spam_counts)
    ]
    y = (rng.random(80) > spam_counts / 40).astype(int)
    config = KernelRidgeConfig()
    docs_df = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs_df, labels(spark, ["quality"], enumerate(y.tolist()))
    )
    fold = F.pmod(F.xxhash64("text"), config.n_folds)
    _, folds, scores = np.array(
        sorted(docs_df.select("doc_id", fold, model.score()).collect())
    ).T

    design = model.features(
        np.array([text_statistics(text.encode()) for text in texts])
    )

    def fit_predict(train_mask):
        gram = design[train_mask].T @ design[train_mask] + config.penalty * np.eye(
            design.shape[1]
        )
        return design @ np.linalg.solve(gram, design[train_mask].T @ y[train_mask])

    oof_scores = np.choose(
        folds.astype(int), [fit_predict(folds != n) for n in range(config.n_folds)]
    )
    calibration_curve = np.sort(oof_scores), isotonic_fit(
        y[np.argsort(oof_scores)], np.ones(80)
    )
    abs_errors = np.abs(scores - np.interp(fit_predict(folds >= 0), *calibration_curve))
    # Allow a small error because scores less than 0.001 apart are binned before calibration.
    assert len(set(scores.round(2))) > 4 and abs_errors.mean() < 0.005


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(50_000).selectExpr("id AS doc_id", "'' AS text")
    with settings(spark, {MAX_BROADCAST_ROWS: 10}):
        filtered_df = prefilter_with_bloom(
            docs_df, docs_df.where("doc_id % 50 = 0"), ["doc_id"]
        )
        assert (
            filtered_df.where("doc_id % 50 = 0").count() == 1_000
            and filtered_df.count() < 3_000
        )


@pytest.mark.parametrize(
    ("rows", "marks", "expected"),
    [
        (
            EDGE_CASE_DOCUMENTS,
            [(1, 1), (6, 1), (8, 1), (9, None), (None, 0), (404, 0)],
            1.0,
        ),
        (EDGE_CASE_DOCUMENTS, [], 0.5),
        ([], [(1, 0)], 0.5),
    ],
    ids=["one class", "no labels", "no documents"],
)
def test_quality_score_is_constant_for_degenerate_training_data(
    spark, rows, marks, expected
):
    model = fit_quality_model(documents(spark, rows), labels(spark, ["quality"], marks))
    scores = documents(spark, EDGE_CASE_DOCUMENTS).select(model.score()).collect()
    assert scores == [(expected,)] * len(EDGE_CASE_DOCUMENTS)


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    rows = held_out_with_labels(queries.quality_scores(spark, medium_dir), medium_dir)
    assert (rows["predicted"] == rows["quality"]).groupby(
        rows["quality"]
    ).mean().min() >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels_df, docs_df = (
        queries.read_table(spark, small_dir, name) for name in ("labels", "documents")
    )
    flipped = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    model, flipped_model = (
        queries.train_quality_model(docs_df, path)
        for path in (small_dir, str(tmp_path))
    )
    assert model.weights == pytest.approx(flipped_model.weights)


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(2)
    dense = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    y = rng.random(300) < sigmoid(3 * dense[:, 0])
    train_mask = rng.random(300) < 0.8
    empty = np.empty(0, int)
    inputs = SparseMatrix(empty, empty, empty, (300, 0)).beside(dense)
    weights = fit_logistic(inputs, y, train_mask, np.full(8, 0.5))
    gradient = dense.T @ (train_mask * (sigmoid(dense @ weights) - y)) + 0.5 * weights
    assert np.abs(gradient).max() < 0.02 and weights.argmax() == 0


def test_chain_trains_on_out_of_fold_probabilities_of_upstream_classifiers(spark):
    label_rows = [
        (n, int(n % 5 == 0), int(n % 7 == 0), int(n % 5 * (n % 7) == 0))
        for n in range(300)
    ]
    texts = [
        (n, generate_text(n, 40) + " nitwit" * a + " orelse" * b)
        for n, a, b, _ in label_rows
    ]
    categories = ["insult", "threat", "toxic"]
    with patch.object(toxicity, "_fit_link", wraps=toxicity._fit_link) as fit_spy:
        chain = fit_chain(
            documents(spark, texts),
            labels(spark, categories, label_rows),
            categories,
            {},
        )

    test_texts = [
        f"{generate_text(999, 40)} {suffix}".encode()
        for suffix in ("", "NITWIT!", "orelse")
    ]
    assert np.round(chain.predict(test_texts)).tolist() == [
        [0, 0, 0],
        [1, 0, 1],
        [0, 1, 1],
    ]
    assert (chain.links["toxic"].weights[len(chain.vocabulary) :][:2] > 0).all()

    first_args = fit_spy.call_args_list[0].args
    last_args = fit_spy.call_args_list[-1].args
    features = first_args[0]
    held_out_mask = ~first_args[3]
    input_probs = last_args[1][0]
    oof_probs = toxicity._fit_link(*first_args).predict(features, [])
    assert held_out_mask.any() and input_probs[held_out_mask] == pytest.approx(
        oof_probs[held_out_mask]
    )


def test_chain_probabilities_match_dense_reference(spark):
    suffixes = ["", "", "", "", " you idiot", " such scum", " idiot scum", " shut it"]
    texts = [generate_text(n, 30) + suffixes[n % 8] for n in range(320)]
    is_toxic = np.array([n % 8 >= 4 for n in range(320)]) ^ (np.arange(320) % 37 == 0)
    docs_df = documents(spark, enumerate(texts))
    chain = fit_chain(
        docs_df, labels(spark, ["toxic"], enumerate(is_toxic.astype(int).tolist()))
    )
    actual = docs_df.select(
        "doc_id", F.pmod(F.xxhash64("text"), 3), chain.probabilities()
    ).collect()
    _, folds, scores = map(np.array, zip(*sorted(actual)))

    words = [split_words(text.encode()) for text in texts]
    stems = [
        [w[:n] for w in doc for n in {4, 5, 7, len(w)} if n <= len(w)] for doc in words
    ]
    counts = np.array(
        [sum(WordArrays(doc).terms()[:, None] == chain.vocabulary) for doc in stems]
    )
    log_length = np.log((np.array(list(map(len, words))) + 100) / 500)

    def fit(y, train_mask, upstream_probs):
        class_masks = np.array([train_mask & y, train_mask & ~y])
        doc_freq = class_masks.astype(int) @ (counts > 0)
        class_sizes = class_masks.sum(axis=1, keepdims=True) + 1
        expected_freq = (
            np.maximum(doc_freq.sum(axis=0), 1) * class_sizes / class_sizes.sum()
        )
        log_ratio = np.subtract(*np.log((doc_freq + 1) / class_sizes))
        llr = (doc_freq * np.log(np.maximum(doc_freq, 1) / expected_freq)).sum(axis=0)
        features = np.where(
            (log_ratio >= np.log(4)) & (llr >= 6), log_ratio, 0
        ) * counts.clip(max=2)
        inputs = np.column_stack([features, *upstream_probs, log_length, np.ones(320)])
        penalty, weights = np.diag([1] * (inputs.shape[1] - 1) + [1e-3]), np.zeros(
            inputs.shape[1]
        )
        for _ in range(30):
            p = sigmoid(inputs @ weights)
            hessian = inputs.T * (train_mask * p * (1 - p)) @ inputs + penalty
            weights -= np.linalg.solve(
                hessian, inputs.T @ (train_mask * (p - y)) + penalty @ weights
            )
        return lambda probs: sigmoid(
            np.column_stack([features, *probs, *inputs.T[-2:]]) @ weights
        )

    oof_probs, expected = [], []
    for word in ("idiot", "scum", ""):
        y = is_toxic & [word in text for text in texts]
        fold_probs = [fit(y, folds != fold, oof_probs)(oof_probs) for fold in range(3)]
        expected.append(fit(y, folds >= 0, oof_probs)(expected))
        oof_probs.append(np.choose(folds, fold_probs))
    np.testing.assert_allclose(scores.T, expected, atol=0.01)
    assert scores[4:8].round().tolist() == [[1, 0, 1], [0, 1, 1], [1, 1, 1], [0, 0, 1]]


def test_training_respects_max_examples_and_max_terms(spark):
    docs_df = documents(spark, [(n, generate_text(n, 10)) for n in range(100)])
    labels_df = labels(spark, ["toxic"], [(n, n % 2) for n in range(1_000)])
    with patch.object(toxicity, "_fit_link", wraps=toxicity._fit_link) as fit_spy:
        chain = fit_chain(
            docs_df,
            labels_df,
            training=ChainTrainingConfig(max_examples=40, max_terms=5),
        )
    assert len(fit_spy.call_args.args[0].n_words) == 40 and len(chain.vocabulary) == 5


@pytest.mark.parametrize(
    ("rows", "marks"),
    [
        (
            EDGE_CASE_DOCUMENTS,
            [(1, 0), (6, 0), (8, 0), (8, 0), (9, None), (None, 1), (404, 1)],
        ),
        ([], []),
    ],
    ids=["no positive", "empty"],
)
def test_toxicity_is_zero_without_positive_examples(spark, rows, marks):
    chain = fit_chain(documents(spark, rows), labels(spark, ["toxic"], marks))
    actual = (
        documents(spark, EDGE_CASE_DOCUMENTS).select(chain.probabilities()).collect()
    )
    assert actual == [((0, 0, 0),)] * len(EDGE_CASE_DOCUMENTS)


def test_toxicity_accuracy_on_held_out_documents(spark, large_dir):
    rows = held_out_with_labels(queries.toxicity_scores(spark, large_dir), large_dir)
    positive_rates = rows.groupby("toxic")["toxic_found"].mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
