"""Model registry: save a classifier with its expected input schema and load it for scoring."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from staywatch.functions.expressions import quoted
from staywatch.models.ensembles import Ensemble
from staywatch.models.fitting import FEATURES, Classifier
from staywatch.sources.store import Manifest, TableStore


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the given numeric and boolean columns, in order, into the ``FEATURES`` array."""
    elements_sql = ", ".join(f"DOUBLE({quoted(name)})" for name in columns)
    return df.selectExpr("*", f"array({elements_sql}) AS {FEATURES}")


@dataclass(frozen=True)
class StoredModel:
    """A classifier with its feature order and the indicator column for each payment type.

    ``details`` holds any extra JSON-serialisable metadata that callers need, such as
    hyperparameters or a threshold.
    """

    classifier: Classifier
    features: list[str]
    payment_indicators: dict[str, str]
    details: dict = field(default_factory=dict)

    def save(self, store: TableStore, name: str) -> None:
        """Publish this model as ``name``. Readers load the previous version until it completes."""
        model = self.classifier.model
        parts = [uuid.uuid4().hex] if model else []
        metadata = {
            "constant": self.classifier.constant,
            "features": self.features,
            "payment_indicators": self.payment_indicators,
            "details": self.details,
        }
        if isinstance(model, Ensemble):
            metadata["ensemble"] = model.save(store.spark, store.path(name, parts[0]))
        elif model:
            PipelineModel([model]).save(store.path(name, parts[0]))
        store.publish(name, lambda _: Manifest(parts, notes=metadata))

    @classmethod
    def load(cls, store: TableStore, name: str) -> StoredModel:
        manifest = store.require(name)
        model, metadata = None, manifest.notes
        if ensemble_kwargs := metadata.get("ensemble"):
            model = Ensemble.load(
                store.spark, store.path(name, manifest.parts[0]), **ensemble_kwargs
            )
        elif manifest.parts:
            (model,) = PipelineModel.load(store.path(name, manifest.parts[0])).stages
        input_schema = metadata["features"], metadata["payment_indicators"]
        return cls(
            Classifier(model, metadata["constant"]),
            *input_schema,
            metadata.get("details", {}),
        )

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``score`` to a batch or streaming DataFrame that has the model's feature columns."""
        return self.classifier.score(assemble_features(encoded_df, self.features)).drop(
            FEATURES
        )
