"""Tune gradient-boosted tree hyperparameters with successive halving.

Every configuration starts with a small tree budget. The better half advances to the next rung with
a larger budget, so most trees are fitted for promising configurations. Every rung uses all rows.
MLlib's booster doesn't support warm starts, so trees are fitted one at a time, exactly as it would
fit them. No tree is fitted twice, and early stopping is checked after every tree. On large inputs,
the rows are binned once and all active trials share each pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field, replace
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from issueclock.concurrency import run_concurrently
from issueclock.models import boosting
from issueclock.models.learners import (
    LogHoursGBTRegressor,
    BoostingParams,
    Encoder,
    HoursPostprocessor,
    build_gbt_model,
)
from issueclock.models.preparation import FeatureAssembler
from issueclock.models.stage import get_slot_names
from issueclock.operators.keyed import union_all
from issueclock.operators.metrics import absolute_error
from issueclock.sources.storage import checkpointed
from issueclock.sources.tables import create_local_df

PARAM_GRID = {
    f"d{depth}_r{rate}_l{min_rows}": BoostingParams(
        max_depth=depth, learning_rate=rate, min_leaf_rows=min_rows
    )
    for depth in (4, 6)
    for rate in (0.1, 0.3)
    for min_rows in (1, 20)
}
BUDGETS, PATIENCE = (5, 10, 20, 40), 5

_TREE_PARAMS = ("maxDepth", "minInstancesPerNode", "minInfoGain", "seed")
_RANKING_SCHEMA = (
    "rung int, rank int, tree_budget int, max_depth int, learning_rate double, min_leaf_rows int, "
    "best_trees int, train_issues bigint, validation_issues bigint, validation_mae double"
)
_PREDICTIONS_SCHEMA = (
    "rung int, rank int, issue_id bigint, actual_hours double, predicted_hours double"
)


@dataclass(eq=False)
class Trial:
    """The ``trees`` fitted so far for one configuration, and the validation MAE after each."""

    settings: BoostingParams
    trees: list[DecisionTreeRegressionModel] = field(default_factory=list)
    errors: list[float] = field(default_factory=list)

    @property
    def best_trees(self) -> int:
        return self.errors.index(min(self.errors)) + 1

    def model(self, spark: SparkSession, num_trees: int) -> GBTRegressionModel:
        return build_gbt_model(
            spark, self.trees[:num_trees], self.settings.learning_rate
        )

    def wants_tree(self, budget: int, patience: int) -> bool:
        """Return True until ``budget`` is reached or ``patience`` trees bring no improvement."""
        return not self.trees or len(self.trees) < min(
            budget, self.best_trees + patience
        )

    def add_tree(self, rows: DataFrame) -> None:
        params = self.settings.as_params()
        regressor = DecisionTreeRegressor(
            **{name: params[name] for name in _TREE_PARAMS}
        )
        if self.trees:
            # Every tree after the first fits the negative gradient of the squared loss.
            scored = self.model(rows.sparkSession, len(self.trees)).transform(rows)
            rows = scored.withColumn("label", 2 * (col("label") - col("prediction")))
        self.trees.append(regressor.fit(rows.select("features", "label")))

    def validate(self, validation: DataFrame) -> None:
        """Record the validation MAE of the current ensemble."""
        current_model = self.model(validation.sparkSession, len(self.trees))
        # Decimal sums are exact, so identical models tie regardless of partitioning.
        mae = avg(absolute_error().try_cast("decimal(28, 12)"))
        scored = HoursPostprocessor().transform(current_model.transform(validation))
        self.errors.append(float(scored.agg(mae).first()[0]))


# Takes a rung's trials and budget, and adds trees until each reaches the budget or stops early.
GrowFunction = Callable[[list[Trial], int], None]


@contextmanager
def _open_trial_grower(
    trials: list[Trial], rows: DataFrame, count: int, held_out: DataFrame, patience: int
) -> Iterator[GrowFunction]:
    spark = rows.sparkSession
    feature_indices = range(len(get_slot_names(rows, "features")))

    def grow_trial(trial: Trial, budget: int) -> None:
        while trial.wants_tree(budget, patience):
            trial.add_tree(rows)
            trial.validate(held_out)

    def grow_independently(rung_trials: list[Trial], budget: int) -> None:
        run_concurrently(
            spark, *(partial(grow_trial, trial, budget) for trial in rung_trials)
        )

    def grow_with_shared_booster(
        booster: boosting.Booster, rung_trials: list[Trial], budget: int
    ) -> None:
        while active_trials := [
            trial for trial in rung_trials if trial.wants_tree(budget, patience)
        ]:
            booster.add_trees([trials.index(trial) for trial in active_trials])
            run_concurrently(
                spark, *(partial(trial.validate, held_out) for trial in active_trials)
            )

    if not boosting.should_use_custom_booster(
        count, len(feature_indices), [trial.settings.max_depth for trial in trials]
    ):
        yield grow_independently
        return
    ensembles = [
        boosting.Ensemble(
            GBTRegressor(**trial.settings.as_params()), feature_indices, trial.trees
        )
        for trial in trials
    ]
    with boosting.booster_of(rows, ensembles) as booster:
        yield partial(grow_with_shared_booster, booster)


@dataclass(frozen=True)
class RungResult:
    """A trial's rank, best tree count and validation error at the end of a rung."""

    rung: int
    rank: int
    budget: int
    trial: Trial
    best_trees: int
    error: float


def _run_rungs(
    trials: list[Trial], grow_fn: GrowFunction, budgets: Sequence[int]
) -> Iterator[RungResult]:
    for rung, budget in enumerate(budgets, start=1):
        grow_fn(trials, budget)
        trials = sorted(
            trials, key=lambda trial: (min(trial.errors), astuple(trial.settings))
        )
        for rank, trial in enumerate(trials, start=1):
            yield RungResult(
                rung, rank, budget, trial, trial.best_trees, min(trial.errors)
            )
        trials = trials[: (len(trials) + 1) // 2]


@dataclass(frozen=True)
class SearchResult:
    """The result of a successive halving search.

    ``ranking`` has one row per rung and rank, and ``predictions`` holds the validation predictions
    behind each row's error. ``winner`` is the best configuration with its best tree count, and
    ``model`` is its end-to-end pipeline for raw issues. If the training or validation set is empty,
    both are None and the DataFrames are empty.
    """

    ranking: DataFrame
    predictions: DataFrame
    trees_fitted: int = 0
    winner: BoostingParams | None = None
    model: PipelineModel | None = None


def successive_halving(
    train: DataFrame,
    validation: DataFrame,
    encoder: Encoder,
    grid: Sequence[BoostingParams] = tuple(PARAM_GRID.values()),
    budgets: Sequence[int] = BUDGETS,
    patience: int = PATIENCE,
) -> SearchResult:
    """Search ``grid`` with one rung per tree budget, ignoring the tree counts set in the grid.

    Both inputs must contain only resolved issues. The encoder and all trees are fitted on the
    training set only.
    """
    if (
        not grid
        or not budgets
        or min(*budgets, patience) < 1
        or list(budgets) != sorted(budgets)
    ):
        raise ValueError(
            "the search needs settings, rising positive budgets and some patience"
        )
    if any(settings.feature_share < 1 for settings in grid):
        raise ValueError(
            "trees that are fitted one at a time can't sample their features"
        )
    spark = train.sparkSession
    row_counts = run_concurrently(spark, train.count, validation.count)
    if 0 in row_counts:
        return SearchResult(
            create_local_df(spark, [], _RANKING_SCHEMA),
            create_local_df(spark, [], _PREDICTIONS_SCHEMA),
        )

    feature_pipeline = Pipeline(stages=[encoder, FeatureAssembler()]).fit(train)
    validation_features = feature_pipeline.transform(validation).select(
        "issue_id", "actual_hours", "features"
    )
    train_rows, held_out = run_concurrently(
        spark,
        partial(LogHoursGBTRegressor.rows, feature_pipeline.transform(train)),
        partial(checkpointed, validation_features),
    )
    trials = [Trial(replace(settings, trees=0)) for settings in grid]
    with _open_trial_grower(
        trials, train_rows, row_counts[0], held_out, patience
    ) as grow_fn:
        rung_results = list(_run_rungs(trials, grow_fn, budgets))

    def to_ranking_row(result: RungResult) -> tuple:
        settings = result.trial.settings
        param_values = (
            settings.max_depth,
            settings.learning_rate,
            settings.min_leaf_rows,
        )
        return (
            result.rung,
            result.rank,
            result.budget,
            *param_values,
            result.best_trees,
            *row_counts,
            result.error,
        )

    def predict_validation(result: RungResult) -> DataFrame:
        scored = HoursPostprocessor().transform(
            result.trial.model(spark, result.best_trees).transform(held_out)
        )
        key_cols = lit(result.rung).alias("rung"), lit(result.rank).alias("rank")
        return scored.select(*key_cols, "issue_id", "actual_hours", "predicted_hours")

    best = next(result for result in reversed(rung_results) if result.rank == 1)
    return SearchResult(
        create_local_df(spark, map(to_ranking_row, rung_results), _RANKING_SCHEMA),
        union_all(map(predict_validation, rung_results)),
        sum(len(trial.trees) for trial in trials),
        replace(best.trial.settings, trees=best.best_trees),
        PipelineModel(
            [
                *feature_pipeline.stages,
                best.trial.model(spark, best.best_trees),
                HoursPostprocessor(),
            ]
        ),
    )
