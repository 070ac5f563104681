"""Impute, scale and encode tabular features, and assemble them with text into one vector.

Every estimator here computes its statistics only from the issues it is fitted on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    desc,
    lit,
    nullif,
    stddev_samp,
    when,
)

from issueclock.functions.columns import flag, or_zero
from issueclock.functions.labels import label_count, label_names
from issueclock.functions.text import text_chars
from issueclock.functions.times import weekday_opened
from issueclock.models.stage import (
    TEXT_VECTOR_COLUMN,
    PersistableTransformer,
    set_slot_names,
    get_slot_names,
)
from issueclock.models.tfidf import count_terms_with_oov, get_top_terms_by_doc_freq

# Default tabular features for all models.
TABULAR_FEATURES = (
    "comment_count",
    "num_assignees",
    "label_count",
    "text_chars",
    "weekday_opened",
)

# Maps each nullable count column to its missing-value indicator column.
MISSING_INDICATOR_COLUMNS = {
    "issue_comment_count": "comment_count_missing",
    "num_assignees": "assignees_missing",
}

# One-hot vectors are dense, with an entry per category, so cardinality must be capped.
MAX_CATEGORIES = 65_536

_DERIVED_FEATURES: dict[str, Callable[[], Column]] = {
    "comment_count": lambda: col("issue_comment_count"),
    "label_count": label_count,
    "text_chars": text_chars,
    "weekday_opened": weekday_opened,
    "is_bot": lambda: col("issue_creator.is_bot"),
    "has_milestone": lambda: col("milestone").isNotNull(),
}


def numeric_feature(issues: DataFrame, name: str) -> Column:
    """Return a feature as a double, deriving it from raw columns if no column has that name."""
    is_derived = name in _DERIVED_FEATURES and name not in issues.columns
    return (_DERIVED_FEATURES[name]() if is_derived else col(name)).cast("double")


def _get_most_frequent_values(issues: DataFrame, column: str, limit: int) -> list[str]:
    """Return a column's ``limit`` most frequent non-null values, breaking ties by code point."""
    counts_df = issues.filter(col(column).isNotNull()).groupBy(column).count()
    return [
        row[0]
        for row in counts_df.orderBy(desc("count"), column).limit(limit).collect()
    ]


class FeatureImputer(Estimator):
    """Imputes numeric columns with the mean and string columns with the mode.

    Both arguments map a column to the name of its 0/1 missing-value indicator. Trees can split on
    the indicator, which substitutes for native handling of missing values.
    """

    def __init__(
        self, means: Mapping[str, str], modes: Mapping[str, str] | None = None
    ):
        super().__init__()
        self.means = dict(means)
        self.modes = dict(modes or {})

    def _fit(self, issues: DataFrame) -> FeatureImputerModel:
        means = {}
        if self.means:
            means = (
                issues.agg(*(avg(name).alias(name) for name in self.means))
                .first()
                .asDict()
            )
        modes = {
            name: next(iter(_get_most_frequent_values(issues, name, 1)), None)
            for name in self.modes
        }
        return FeatureImputerModel(means, modes, self.means | self.modes)


class FeatureImputerModel(PersistableTransformer):
    def __init__(
        self,
        means: Mapping[str, float | None] | None = None,
        modes: Mapping[str, str | None] | None = None,
        marks: Mapping[str, str] | None = None,
    ):
        super().__init__(means=means, modes=modes, marks=marks)

    def _transform(self, issues: DataFrame) -> DataFrame:
        indicators = {
            indicator: flag(col(name).isNull())
            for name, indicator in self["marks"].items()
        }
        imputed = {
            name: coalesce(name, lit(mode)) for name, mode in self["modes"].items()
        }
        for name, mean in self["means"].items():
            imputed[name] = coalesce(col(name).cast("double"), lit(mean))
        return issues.withColumns(indicators).withColumns(imputed)


class ZScoreScaler(Estimator):
    """Standardizes with the sample standard deviation. ``features`` maps input to output columns.

    Nulls are preserved, and a feature that is constant in training is scaled to 0.
    """

    def __init__(self, features: Mapping[str, str]):
        super().__init__()
        self.features = dict(features)

    def _fit(self, issues: DataFrame) -> ZScoreScalerModel:
        values = [numeric_feature(issues, name) for name in self.features]
        moments_df = issues.agg(
            *(array(avg(value), stddev_samp(value)) for value in values)
        )
        scales = [
            {"feature": name, "output": output, "mean": mean, "deviation": stddev}
            for (name, output), (mean, stddev) in zip(
                self.features.items(), moments_df.first()
            )
        ]
        return ZScoreScalerModel(scales)


class ZScoreScalerModel(PersistableTransformer):
    def __init__(self, scales: Sequence[Mapping] = ()):
        super().__init__(scales=list(scales))

    def _transform(self, issues: DataFrame) -> DataFrame:
        z_scores = {}
        for scale in self["scales"]:
            value = numeric_feature(issues, scale["feature"])
            if scale["deviation"]:
                z_scores[scale["output"]] = (value - scale["mean"]) / scale["deviation"]
            else:
                z_scores[scale["output"]] = when(value.isNotNull(), 0.0)
        return issues.withColumns(z_scores)


class CategoryOneHotEncoder(Estimator):
    """One-hot encodes a string column, reserving the last slot for nulls and unseen values."""

    def __init__(self, column: str):
        super().__init__()
        self.column = column

    def _fit(self, issues: DataFrame) -> CategoryOneHotEncoderModel:
        categories = _get_most_frequent_values(issues, self.column, MAX_CATEGORIES + 1)
        if len(categories) > MAX_CATEGORIES:
            raise ValueError(
                f"{self.column} has over {MAX_CATEGORIES} values, too many to encode"
            )
        return CategoryOneHotEncoderModel(self.column, categories)


class CategoryOneHotEncoderModel(PersistableTransformer):
    """Adds the vector column ``<column>_slots``."""

    def __init__(self, column: str = "", categories: Sequence[str] = ()):
        super().__init__(column=column, categories=list(categories))

    def slot(self) -> Column:
        categories = lit(self["categories"]).cast("array<string>")
        position = nullif(array_position(categories, col(self["column"])), lit(0))
        return coalesce(position - 1, lit(len(self["categories"]))).cast("int")

    def encoded(self) -> Column:
        leading_zeros, zero = self.slot(), lit(0)
        trailing_zeros = len(self["categories"]) - leading_zeros
        return concat(
            array_repeat(zero, leading_zeros),
            lit([1]),
            array_repeat(zero, trailing_zeros),
        )

    def _transform(self, issues: DataFrame) -> DataFrame:
        column = self["column"]
        output = f"{self['column']}_slots"
        slot_names = [f"{column}:{value}" for value in self["categories"]] + [
            f"{column} unseen"
        ]
        return set_slot_names(
            issues.withColumn(output, array_to_vector(self.encoded())),
            output,
            slot_names,
        )


class LabelMultiHotEncoder(Estimator):
    """Multi-hot encodes the ``size`` most frequent labels; others share out-of-vocabulary slots."""

    def __init__(self, size: int = 100):
        super().__init__()
        self.size = size

    def _fit(self, issues: DataFrame) -> LabelMultiHotEncoderModel:
        _, top_labels = get_top_terms_by_doc_freq(issues, label_names(), self.size)
        return LabelMultiHotEncoderModel(list(top_labels))


class LabelMultiHotEncoderModel(PersistableTransformer):
    """Adds the vector column ``label_slots``."""

    def __init__(self, names: Sequence[str] = ()):
        super().__init__(names=list(names))

    def _transform(self, issues: DataFrame) -> DataFrame:
        return count_terms_with_oov(
            issues, label_names(), self["names"], "label_slots", binary=True
        )


class FeatureAssembler(PersistableTransformer):
    """Assembles ``vectors``, then ``numbers`` (nulls as 0), into ``features`` with named slots."""

    def __init__(
        self,
        numbers: Iterable[str] = TABULAR_FEATURES,
        vectors: Sequence[str] = (TEXT_VECTOR_COLUMN,),
    ):
        super().__init__(numbers=list(numbers), vectors=list(vectors))

    def _transform(self, issues: DataFrame) -> DataFrame:
        numeric_columns = {
            f"_{name}": or_zero(numeric_feature(issues, name))
            for name in self["numbers"]
        }
        assembler = VectorAssembler(
            inputCols=[*self["vectors"], *numeric_columns], outputCol="features"
        )
        slot_names = [
            name
            for vector in self["vectors"]
            for name in get_slot_names(issues, vector)
        ]
        assembled_df = assembler.transform(issues.withColumns(numeric_columns)).drop(
            *numeric_columns
        )
        return set_slot_names(assembled_df, "features", [*slot_names, *self["numbers"]])
