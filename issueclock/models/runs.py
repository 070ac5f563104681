"""Persist a model run's artifacts to the warehouse: the model, its predictions and a report."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count

from issueclock.operators import metrics
from issueclock.sources import storage
from issueclock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class UnreadableModelError(OSError):
    """Raised when a path does not contain a complete saved model."""


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the model that :meth:`ModelRun.save` wrote to ``path``."""
    if not path or not storage.exists(spark, f"{path}/metadata"):
        raise UnreadableModelError(f"there is no saved model at {path!r}")
    try:
        return PipelineModel.load(path)
    except Exception as error:
        raise UnreadableModelError(
            f"the model at {path} is damaged or incomplete"
        ) from error


class ModelRun:
    """One run of the model ``name``. Writes to a new directory so earlier runs are preserved."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse, self.name = warehouse, name
        started_at = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
        self.folder = warehouse.path(f"runs/{name}/{started_at}-{uuid4().hex[:8]}")

    def save(self, model: PipelineModel) -> str:
        """Save the model with its preprocessing stages; return the path for :func:`load_model`."""
        path = f"{self.folder}/model"
        model.save(path)
        log.info("%s: model saved at %s", self.name, path)
        return path

    def publish(self, predictions: DataFrame) -> DataFrame:
        """Write the table ``<name>_predictions`` and read it back."""
        comment = f"The latest predictions of the model {self.name}"
        return self.warehouse.publish(f"{self.name}_predictions", predictions, comment)

    def report(self, run_metrics: Any) -> None:
        """Log the metrics and write them to ``report.json``."""
        report_json = json.dumps(run_metrics)
        log.info("%s: %s", self.name, report_json)
        storage.write_bytes(
            self.warehouse.spark, f"{self.folder}/report.json", report_json.encode()
        )

    def report_error(self, predictions: DataFrame, median: float | None) -> None:
        """Report the error in hours for the model and a constant training-``median`` baseline."""
        metrics_df = predictions.agg(
            count("*").alias("issues"),
            metrics.open_share().alias("open_share"),
            *metrics.mae_and_macro_f1(),
            avg(F.abs(col("actual_hours") - median)).alias("median_mae"),
        )
        self.report(metrics_df.first().asDict() | {"median_hours": median})

    def report_f1(self, predictions: DataFrame) -> None:
        """Report macro and per-class F1 of ``predicted_class`` against ``actual_class``."""
        f1_scores = metrics.class_f1(col("actual_class"), col("predicted_class"))
        metrics_df = predictions.agg(
            count("*").alias("issues"),
            count("actual_class").alias("resolved"),
            metrics.mean_ignoring_nulls(f1_scores).alias("macro_f1"),
            array(*f1_scores).alias("class_f1"),
        )
        self.report(metrics_df.first().asDict())
