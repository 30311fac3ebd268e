"""Versioned storage for click models."""

import uuid
from dataclasses import asdict

from pyspark.sql import SparkSession

from adtally.ml.model import ClickModel, TrainingStats
from adtally.schemas import FEATURE_LAYOUT
from adtally.sources import files
from adtally.sources.parquet import read_parquet, write_parquet


class UnknownModelError(LookupError):
    """Raised when the requested model version is not in the registry."""


class ModelRegistry:
    """Stores each version's trees, feature layout and training statistics in its own folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._published = files.Journal(spark, f"{path}/published")

    def current_version(self) -> str | None:
        return self._published.read().get("current")

    def versions(self) -> list[str]:
        """Return all published versions, oldest first."""
        return list(self._published.read().get("folders", {}))

    def publish(self, model: ClickModel, version: str) -> None:
        """Store ``model`` as a new ``version``, which becomes current once it is fully written."""
        last_entry_number = self._published.last_number()
        folders = self._published.read(last_entry_number).get("folders", {})
        if version in folders:
            raise ValueError(f"Model version {version!r} already exists")

        folder_name = uuid.uuid4().hex
        model_path = f"{self.path}/{folder_name}"
        write_parquet(model.layout, f"{model_path}/layout")
        model_data = {
            "trees": model.trees,
            "intercept": model.intercept,
            "price_borders": model.price_borders,
            "gains": model.gains,
            "trained_on": asdict(model.trained_on),
        }
        files.create_json(self.spark, f"{model_path}/card.json", model_data)
        record = {"current": version, "folders": {**folders, version: folder_name}}
        self._published.add(record, after=last_entry_number)

    def load(self, version: str | None = None) -> ClickModel:
        """Load a published model version, defaulting to the current one."""
        published = self._published.read()
        version = version or published.get("current")
        if version not in published.get("folders", {}):
            raise UnknownModelError(f"No model {version or 'at all'} in {self.path}")

        model_path = f"{self.path}/{published['folders'][version]}"
        model_data = files.read_json(self.spark, f"{model_path}/card.json")
        model_data["trained_on"] = TrainingStats(**model_data["trained_on"])
        layout = read_parquet(self.spark, f"{model_path}/layout", FEATURE_LAYOUT)
        return ClickModel(**model_data, layout=layout, version=version)
