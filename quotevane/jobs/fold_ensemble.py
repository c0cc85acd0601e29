"""Select a model and tree count by cross-validation, and submit the fold models' mean prediction.

A single holdout evaluates only on the last stocks and excludes them from training. Here every label
is used for both evaluation and training. Folds are grouped by period to prevent leakage from
market-wide moves.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotevane.jobs.forecast import (
    load_or_build_scoring_table,
    load_or_build_training_table,
)
from quotevane.jobs.submission import write_submission
from quotevane.jobs.tree_export import StoredTrees
from quotevane.models.early_stopping import PATIENCE
from quotevane.models.fold_boosting import build_error_curves, fit_folds
from quotevane.models.histogram_boosting import HISTOGRAM_MODELS, BoostedTrees
from quotevane.models.tree_growth import TreeBoostingParams
from quotevane.operators.joins import union_tagged
from quotevane.operators.splits import with_period_folds
from quotevane.runtime import checkpoint
from quotevane.schemas import BUCKET_KEY, FEATURES, MISSING_FEATURE
from quotevane.sources import files
from quotevane.sources.manifests import compute_table_fingerprint
from quotevane.sources.stored import StoredTable
from quotevane.sources.tables import TableReader

N_FOLDS = 5


class FoldEnsemble:
    """Runs cross-validation and stores the results in a subfolder of ``folder/runs``.

    A completed run with the same training table and settings is reused.
    """

    def __init__(
        self,
        reader: TableReader,
        folder: str,
        presets: Mapping[str, TreeBoostingParams] = HISTOGRAM_MODELS,
        *,
        n_folds: int = N_FOLDS,
        weighting: str = "relative",
        patience: int = PATIENCE,
    ):
        self._tables = reader
        self._folder = folder
        self._spark = reader.spark
        self._presets, self._n_folds = presets, n_folds
        self._weighting = weighting
        self._patience = patience
        # This table is written last, so its commit identifies the completed run.
        self._curves = StoredTable(self._spark, f"{folder}/curves")

    def fit(self) -> None:
        """Cross-validate the presets on all labelled buckets, deduplicated by bucket key."""
        training_df = load_or_build_training_table(
            self._tables, f"{self._folder}/training_table"
        )
        settings = dict(self._presets), self._n_folds, self._weighting, self._patience
        run_fingerprint = repr((*settings, compute_table_fingerprint(training_df)))
        if self._curves.just_wrote(run_fingerprint):
            return
        labelled_df = checkpoint(
            training_df.dropna(subset=["target"]).dropDuplicates(BUCKET_KEY)
        )
        folds_df = checkpoint(with_period_folds(labelled_df, self._n_folds))
        cv_results = fit_folds(
            folds_df, self._presets, FEATURES, self._weighting, self._patience
        )

        run_dir = self._new_folder("runs")
        best_preset = min(cv_results, key=lambda name: min(cv_results[name].errors))
        StoredTrees(self._spark, f"{self._folder}/{run_dir}/nodes").save(
            {best_preset: cv_results[best_preset].averaged()}
        )
        predictions_by_model = {
            name: result.predict_out_of_fold(folds_df)
            for name, result in cv_results.items()
        }
        out_of_fold_df = union_tagged("model", predictions_by_model).drop(*FEATURES)
        StoredTable(self._spark, f"{self._folder}/{run_dir}/out_of_fold").replace(
            out_of_fold_df
        )
        self._curves.replace(
            build_error_curves(self._spark, cv_results).coalesce(1),
            run_fingerprint,
            run=run_dir,
        )

    def curves(self) -> DataFrame:
        """Return each preset's out-of-fold error after every boosting round."""
        return self._curves.read()

    def out_of_fold(self) -> DataFrame:
        """Return each preset's prediction per label, from the model that held out its period."""
        return StoredTable(self._spark, f"{self._run()}/out_of_fold").read()

    def model(self) -> BoostedTrees:
        """Return the averaged fold models of the lowest-error preset; ties go to the first one."""
        (model,) = StoredTrees(self._spark, f"{self._run()}/nodes").load().values()
        return model

    def submit(self) -> DataFrame:
        """Write the selected model's predictions to a new submission file and return its rows."""
        scoring_df = load_or_build_scoring_table(
            self._tables, f"{self._folder}/scoring_table"
        )
        predictions_df = self.model().predict(
            scoring_df.replace(MISSING_FEATURE, None, FEATURES)
        )
        predictions_df = predictions_df.withColumnRenamed("prediction", "target")
        path = f"{self._folder}/{self._new_folder('submissions')}/submission.csv"
        return write_submission(predictions_df, scoring_df, path)

    def _run(self) -> str:
        if not self._curves.exists():
            raise FileNotFoundError(f"no finished cross-validation in {self._folder}")
        return f"{self._folder}/{self._curves.latest().notes['run']}"

    def _new_folder(self, parent_dir: str) -> str:
        return f"{parent_dir}/{len(files.list_names(self._spark, f'{self._folder}/{parent_dir}')):08}"
