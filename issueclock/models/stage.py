"""Base class for this package's pipeline stages, and helpers for naming vector slots."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

# Output column of every text encoder.
TEXT_VECTOR_COLUMN = "text_vector"


class PersistableTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer with JSON-serializable state, so that a fitted pipeline can save and load it.

    Spark instantiates a stage before loading its state, so all constructor arguments need defaults.
    """

    values = Param(Params._dummy(), "values", "the JSON values that define the stage")

    def __init__(self, **values: Any):
        super().__init__()
        self._set(values=values)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(self.values)[name]


def set_slot_names(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Store slot names in a vector column's metadata, where MLlib also reads the vector size."""
    slots = [{"idx": index, "name": name} for index, name in enumerate(names)]
    attributes = {"attrs": {"numeric": slots}, "num_attrs": len(slots)}
    return df.withMetadata(column, {"ml_attr": attributes})


def get_slot_names(df: DataFrame, column: str) -> list[str]:
    return [
        slot["name"]
        for slot in df.schema[column].metadata["ml_attr"]["attrs"]["numeric"]
    ]


def text_slot_names(width: int) -> list[str]:
    return [f"text_{index}" for index in range(width)]
