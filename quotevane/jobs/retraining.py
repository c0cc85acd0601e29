"""Retrain on late-arriving data and promote the new model only if it beats the serving one."""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.functions.metrics import rmspe
from quotevane.jobs.forecast import load_or_build_scoring_table
from quotevane.jobs.live_features import LiveFeatures
from quotevane.jobs.stored_book import StoredBook
from quotevane.jobs.stored_labels import StoredLabels
from quotevane.jobs.submission import submit_predictions
from quotevane.models.learners import (
    LIGHT,
    BoostingParams,
    fit_boosting,
    predict,
    save_model,
)
from quotevane.models.validation import Holdout, split_holdout
from quotevane.operators.features import build_training_rows
from quotevane.operators.splits import ordered_split
from quotevane.runtime import checkpoint, run_concurrently
from quotevane.schemas import BUCKET_KEY, FEATURES
from quotevane.sources import files
from quotevane.sources.manifests import compute_table_fingerprint
from quotevane.sources.tables import TableReader


@dataclass(frozen=True)
class PromotionDecision:
    """The outcome of a champion/challenger comparison and the errors it was based on."""

    label: str
    new_model: str
    promoted: bool
    old_model: str | None = None
    old_rmspe: float | None = None
    new_rmspe: float | None = None

    @property
    def serving_model(self) -> str:
        """The name of the serving model after this decision."""
        return self.new_model if self.promoted else self.old_model


class ModelRegistry:
    """Saved models and a numbered decision log whose latest entry identifies the serving model.

    A decision is published atomically, and only after its models are fully saved, so the serving
    model is always complete even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def decisions(self) -> list[PromotionDecision]:
        """Return all logged decisions, oldest first."""
        log_dir = f"{self._folder}/decisions"
        names = (
            name
            for name in files.list_names(self._spark, log_dir)
            if name.endswith(".json")
        )
        return [
            PromotionDecision(
                **json.loads(files.read_text(self._spark, f"{log_dir}/{n}"))
            )
            for n in names
        ]

    def decision_on(self, label: str) -> PromotionDecision | None:
        """Return the decision with this label, or ``None`` if there is none."""
        return next(
            (decision for decision in self.decisions() if decision.label == label), None
        )

    def serving(self) -> PipelineModel:
        """Load the current serving model."""
        return self._load(self.decisions()[-1].serving_model)

    def start_with(self, fit: Callable[[], PipelineModel]) -> None:
        """Fit and save the initial serving model, unless one already exists."""
        if not self.decisions():
            self._publish(
                PromotionDecision("first model", self._save(fit()), promoted=True)
            )

    def challenge(
        self, label: str, fit: Callable[[], PipelineModel], holdout_df: DataFrame
    ) -> DataFrame:
        """Fit a challenger and promote it if it has the lower RMSPE on ``holdout_df``.

        Returns the holdout rows with ``old_prediction``, ``new_prediction`` and ``promoted``. If
        ``label`` already has a decision, its models are reused and nothing is fitted or changed.
        """
        decision = self.decision_on(label)
        if decision:
            champion = decision.old_model
            challenger = decision.new_model
        else:
            champion = self.decisions()[-1].serving_model
            challenger = self._save(fit())
        for column, name in {
            "old_prediction": champion,
            "new_prediction": challenger,
        }.items():
            holdout_df = predict(self._load(name), holdout_df).withColumnRenamed(
                "prediction", column
            )
        predictions = checkpoint(holdout_df)
        if not decision:
            metrics = [
                rmspe("target", f"{prefix}_prediction") for prefix in ("old", "new")
            ]
            old_rmspe, new_rmspe = predictions.agg(*metrics).first()
            promoted = new_rmspe is not None and new_rmspe < old_rmspe
            decision = PromotionDecision(
                label, challenger, promoted, champion, old_rmspe, new_rmspe
            )
            self._publish(decision)
        return predictions.withColumn("promoted", F.lit(decision.promoted))

    def _save(self, model: PipelineModel) -> str:
        name = uuid.uuid4().hex
        save_model(self._spark, model, f"{self._folder}/{name}")
        return name

    def _load(self, name: str) -> PipelineModel:
        return PipelineModel.load(f"{self._folder}/{name}")

    def _publish(self, decision: PromotionDecision) -> None:
        path = f"{self._folder}/decisions/{len(self.decisions()):08}.json"
        files.publish_text(self._spark, path, json.dumps(asdict(decision)))


def retrain(
    tables: TableReader, folder: str, params: BoostingParams = LIGHT
) -> DataFrame:
    """Ingest late snapshots and labels, evaluate a challenger and write a new submission.

    ``folder`` holds the book, features, labels, ``models`` and submissions, so each batch builds on
    the previous ones. A batch is identified by its fingerprint: a new batch gets its own fit and
    decision, an interrupted one resumes, and one that already has a decision is a no-op. Returns
    each holdout bucket with its features, both predictions and the promotion decision.
    """
    spark = tables.spark
    registry = ModelRegistry(tables.spark, f"{folder}/models")

    def fit_initial_model() -> PipelineModel:
        holdout = split_holdout(build_training_rows(tables.targets(), tables.book()))
        return fit_boosting(holdout.fitting, params)

    training_data = _TrainingData(spark, folder)
    # Fitting runs hundreds of short jobs, which leaves cores free for the initial table load.
    run_concurrently(
        spark,
        lambda: registry.start_with(fit_initial_model),
        lambda: training_data.load(tables),
    )
    batch_id = f"snapshots {compute_table_fingerprint(tables.late_book())}, labels {compute_table_fingerprint(tables.label_lines())}"
    if registry.decision_on(batch_id) is None:
        training_data.apply_delivery(tables)
    updated_split = _split_at_original_cutoff(
        training_data.labelled_features(), tables.targets()
    )
    predictions = registry.challenge(
        batch_id,
        lambda: fit_boosting(updated_split.fitting, params),
        updated_split.held_out,
    )
    _submit_if_needed(registry, tables, folder)
    result_columns = ["old_prediction", "new_prediction", "promoted"]
    return predictions.select(
        *BUCKET_KEY, "target", F.array(*FEATURES).alias("features"), *result_columns
    )


class _TrainingData:
    """The stored book, features and labels, with all batches to date applied."""

    def __init__(self, spark: SparkSession, folder: str):
        self._book = StoredBook(spark, f"{folder}/book")
        self._features = LiveFeatures(spark, f"{folder}/features", count_copies=False)
        self._labels = StoredLabels(spark, folder)

    def load(self, tables: TableReader) -> None:
        """Run the initial load of the book, features and labels, skipping any that exist."""
        run_concurrently(
            tables.spark,
            lambda: self._book.load(tables.book()),
            lambda: self._features.load(tables.book()),
            lambda: self._labels.load(tables.targets()),
        )

    def apply_delivery(self, tables: TableReader) -> None:
        """Ingest the late snapshots and label lines."""

        def update_book() -> None:
            self._features.apply_delivery(self._book.read(), tables.late_book())
            self._book.upsert(tables.late_book())

        def update_labels() -> None:
            self._labels.apply_delivery(tables.label_lines())

        run_concurrently(tables.spark, update_book, update_labels)

    def labelled_features(self) -> DataFrame:
        """Return the non-null labels, left-joined to their features."""
        labels = (
            self._labels.read().select(*BUCKET_KEY, "target").dropna(subset=["target"])
        )
        return checkpoint(labels.join(self._features.read(), BUCKET_KEY, "left"))


def _submit_if_needed(
    registry: ModelRegistry, tables: TableReader, folder: str
) -> None:
    """Write a submission with the serving model, unless one exists for the latest decision."""
    spark = tables.spark
    marker = f"_AFTER_DECISION_{len(registry.decisions()) - 1}"
    existing = files.list_names(spark, f"{folder}/submissions")
    if existing and files.exists(
        spark, f"{folder}/submissions/{existing[-1]}/{marker}"
    ):
        return
    submission_dir = f"{folder}/submissions/{len(existing):08}"
    scoring = load_or_build_scoring_table(tables, f"{folder}/scoring_table")
    submit_predictions(registry.serving(), scoring, submission_dir)
    files.publish_text(spark, f"{submission_dir}/{marker}", "")


def _split_at_original_cutoff(df: DataFrame, initial_targets: DataFrame) -> Holdout:
    """Hold out the buckets after the initial model's training cutoff, for a fair comparison."""
    initial_train = ordered_split(initial_targets).filter(F.col("split") == "train")
    cutoff = initial_train.agg(F.max(F.struct(*BUCKET_KEY))).first()[0]
    is_after_cutoff = F.struct(*BUCKET_KEY) > F.struct(
        *(F.lit(cutoff[n]).cast("long").alias(n) for n in BUCKET_KEY)
    )
    return Holdout(
        fitting=df.filter(~is_after_cutoff), held_out=df.filter(is_after_cutoff)
    )
