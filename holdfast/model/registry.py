"""Model registry that stores versions and tracks which one is serving."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.model.scoring import ChurnModel
from holdfast.model.training import TrainingResult, holdout_auc
from holdfast.operators.joins import join_lookup, fits_broadcast
from holdfast.runtime.folders import Folder, Location
from holdfast.runtime.session import run_concurrently

_VERSION_SCHEMA = "model_version int, trigger_batch_no bigint, history_rows bigint, feature_count int, auc double"


class ModelVersion(NamedTuple):
    """A registry entry. ``trigger_batch_no`` is None if no batch triggered the training."""

    model_version: int
    trigger_batch_no: int | None
    history_rows: int
    feature_count: int
    auc: float | None


class ModelRegistry:
    """Stores models in ``version=N`` folders, numbered from 0; serves the highest promoted one."""

    def __init__(self, spark: SparkSession, path: Location) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._promotions = self.folder / "promoted"
        self._at_hand: dict[int, ChurnModel] = {}

    def register(
        self,
        training_result: TrainingResult,
        history: DataFrame,
        trigger_batch_no: int | None = None,
    ) -> ModelVersion:
        """Save the model as the next version, with its AUC on the holdout set of ``history``."""
        model, sizes = training_result
        version_no = max(self.folder.numbers("version"), default=-1) + 1
        with self._folder_of(version_no).drafted() as staging_folder:
            auc, _ = run_concurrently(
                self.spark,
                lambda: holdout_auc(model, history),
                lambda: model.save(staging_folder),
            )
            feature_count = len(model.features.slots)
            version = ModelVersion(
                version_no, trigger_batch_no, sizes.history_rows, feature_count, auc
            )
            (staging_folder / "version.json").write_json(version._asdict())
        self._at_hand = {version_no: model}
        return version

    def promote(self, version: ModelVersion) -> None:
        """Mark a saved version as serving, regardless of its AUC. Idempotent."""
        (self._promotions / f"version={version.model_version}").first_json(
            version._asdict()
        )

    def newest(self) -> ModelVersion | None:
        """Return the latest saved version, promoted or not."""
        version_numbers = self.folder.numbers("version")
        return self._entry(version_numbers[-1]) if version_numbers else None

    def serving(self, unfinished: Collection[int] = ()) -> ModelVersion | None:
        """Return the highest promoted version not triggered by an ``unfinished`` batch."""
        for version_no in reversed(self._promotions.numbers("version")):
            version = self._entry(version_no)
            if version.trigger_batch_no not in unfinished:
                return version
        return None

    def load(self, version_no: int) -> ChurnModel:
        """Load a saved model. The last one used is cached to avoid reloading it for every batch."""
        model = self._at_hand.get(version_no) or ChurnModel.load(
            self._folder_of(version_no)
        )
        self._at_hand = {version_no: model}
        return model

    def versions(self) -> DataFrame:
        """Return all registry entries as a DataFrame."""
        metadata_glob = self.folder / "version=*" / "version.json"
        return self.spark.read.schema(_VERSION_SCHEMA).json(metadata_glob.path)

    def describe(self, scored_df: DataFrame, key: str) -> DataFrame:
        """Join version metadata onto rows that have a ``model_version`` and a unique ``key``."""
        versions = self.versions()
        return join_lookup(
            scored_df, versions, ["model_version"], key, small=fits_broadcast(versions)
        )

    def _entry(self, version_no: int) -> ModelVersion:
        return ModelVersion(
            **(self._folder_of(version_no) / "version.json").read_json()
        )

    def _folder_of(self, version_no: int) -> Folder:
        return self.folder / f"version={version_no}"
