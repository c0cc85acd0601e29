"""Streaming inference for scoring keys using a saved model."""

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.models.learners import predict
from quotevane.operators.features import book_features
from quotevane.schemas import BUCKET_KEY, SCORING_KEY_SCHEMA
from quotevane.sources import files
from quotevane.sources.stored import StoredTable
from quotevane.streaming.base import StreamJob
from quotevane.streaming.history import HistoryTable


class ModelScoringStream(StreamJob):
    """Appends a prediction for each incoming key, even if its bucket has no snapshots."""

    schema = SCORING_KEY_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._features = HistoryTable(spark, f"{folder}/features")
        self._predictions = StoredTable(spark, f"{folder}/predictions")
        # Holds the model's directory name. Written only after the model is fully saved.
        self._model_pointer = f"{folder}/models/current"

    def prepare(self, fit_model: Callable[[], PipelineModel], book: DataFrame) -> None:
        """Save the fitted model and the features of ``book``, skipping any that already exist."""
        if not files.exists(self.spark, self._model_pointer):
            model_id = uuid.uuid4().hex
            fit_model().write().session(self.spark).save(
                f"{self.folder}/models/{model_id}"
            )
            files.publish_text(self.spark, self._model_pointer, model_id)
        if not self._features.exists():
            self._features.add(book_features(book), "whole book")

    @cached_property
    def model(self) -> PipelineModel:
        """The saved model, loaded on first access."""
        model_id = files.read_text(self.spark, self._model_pointer)
        return PipelineModel.load(f"{self.folder}/models/{model_id}")

    def process(self, batch: DataFrame, batch_id: str) -> None:
        if self._predictions.just_wrote(batch_id):
            return
        features = self._features.rows_of(batch.select(*BUCKET_KEY))
        scored_df = predict(self.model, batch.join(features, BUCKET_KEY, "left"))
        predictions = scored_df.select("row_id", F.col("prediction").alias("target"))
        self._predictions.append(predictions, batch_id)

    def read(self) -> DataFrame:
        return self._predictions.read()
