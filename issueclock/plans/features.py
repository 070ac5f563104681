"""Jobs that prepare issues for the models: datasets, features, text vectors and splits.

Estimators are fitted on the issues created before ``cutoff`` and applied to all issues.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from issueclock.functions.resolution import hours_to_close
from issueclock.functions.times import instant
from issueclock.models import cooccurrence, target_encoding
from issueclock.models.embeddings import RandomIndexingWordVectors
from issueclock.models.preparation import (
    MISSING_INDICATOR_COLUMNS,
    FeatureAssembler,
    FeatureImputer,
    CategoryOneHotEncoder,
    ZScoreScaler,
)
from issueclock.models.runs import ModelRun
from issueclock.models.tfidf import MODEL_VOCAB_SIZE, TfIdf, TfIdfModel
from issueclock.operators import features, linked_repos, splits
from issueclock.operators.skew import lookup
from issueclock.plans.inputs import (
    TEST_FROM,
    VALIDATION_FROM,
    load_frozen_encoder,
    read_issue_texts,
    load_pretrained_word_vectors,
    training_issues,
)
from issueclock.schemas import DIM_ISSUE, TRAINING_ISSUES, WIDE_FACT
from issueclock.sources import storage
from issueclock.sources.tables import read_table
from issueclock.sources.warehouse import Warehouse
from issueclock.sources.word_vectors import VECTOR_WIDTH

DATASET_COLUMNS = (
    "issue_id",
    "repo_id",
    "issue_title",
    "issue_body",
    "author_association",
    "is_bot",
    "issue_comment_count",
    "num_assignees",
    "label_count",
    "has_milestone",
    "text_chars",
    "issue_created_at",
    "weekday_opened",
    "hour_opened",
    "resolution_hours",
    "resolution_class",
)


def extract_issue_dataset(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the ``issue_dataset`` table with each issue's opening snapshot and resolution time."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source_dfs = (
        read_table(spark, data_dir, table) for table in (WIDE_FACT, DIM_ISSUE)
    )
    dataset = features.build_issue_features(*source_dfs).select(*DATASET_COLUMNS)
    return warehouse.publish(
        "issue_dataset", dataset, "Issues at opening, with their target"
    )


def build_training_issues(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``training_issues`` with each issue's opening snapshot and latest close time.

    The warehouse location can then be used as ``data_dir`` for any model job or experiment.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    source_dfs = (
        read_table(spark, data_dir, table) for table in (WIDE_FACT, DIM_ISSUE)
    )
    warehouse.create(TRAINING_ISSUES)
    warehouse.replace(TRAINING_ISSUES, features.training_issues(*source_dfs))
    return warehouse.read(TRAINING_ISSUES)


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's text length, weekday opened, label indicators and assignee count."""
    return features.engineered_features(read_issue_texts(spark, data_dir))


def repo_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time repository history features as of each issue's creation."""
    return features.repo_history(training_issues(spark, data_dir))


def tfidf_vocabulary(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    terms: int = MODEL_VOCAB_SIZE,
    path: str | None = None,
) -> DataFrame:
    """Fit a TF-IDF model, save it to ``path`` and return the reloaded vocabulary.

    Overwrites an existing TF-IDF model, but raises an error if ``path`` contains anything else.
    """
    path = path or storage.scratch_path(spark, "vocabulary")
    model = TfIdf(terms).fit(
        splits.filter_created_before(read_issue_texts(spark, data_dir), cutoff)
    )
    model_exists = storage.exists(spark, path) and isinstance(
        TfIdfModel.load(path), TfIdfModel
    )
    (model.write().overwrite() if model_exists else model.write()).save(path)
    return TfIdfModel.load(path).vocabulary(spark)


def tfidf_vectors(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    terms: int = MODEL_VOCAB_SIZE,
) -> DataFrame:
    """Return each issue's sparse TF-IDF vector as one row per vocabulary term it contains."""
    issues = read_issue_texts(spark, data_dir)
    return (
        TfIdf(terms)
        .fit(splits.filter_created_before(issues, cutoff))
        .term_weights(issues)
    )


def learned_issue_vectors(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    path: str | None = None,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Train word vectors on the issues, save them to ``path`` and average them per issue."""
    issues = read_issue_texts(spark, data_dir)
    model = RandomIndexingWordVectors(path, width).fit(
        splits.filter_created_before(issues, cutoff)
    )
    return model.issue_vectors(issues).drop("token_count")


def window_word_vectors(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    path: str | None = None,
    window: int = cooccurrence.WINDOW,
    width: int = VECTOR_WIDTH,
    min_count: int = cooccurrence.MIN_COUNT,
) -> DataFrame:
    """Train co-occurrence word vectors and save them for use as other jobs' ``vectors`` input."""
    issues = splits.filter_created_before(read_issue_texts(spark, data_dir), cutoff)
    word_vectors = cooccurrence.train_cooccurrence_vectors(
        issues, window, width, min_count
    )
    path = path or f"{storage.scratch_path(spark, 'words')}.parquet"
    cooccurrence.save_word_vectors(word_vectors, path)
    return word_vectors


def pretrained_issue_vectors(
    spark: SparkSession,
    data_dir: str,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Embed each issue by averaging pretrained word vectors; ``vectors`` may be a text file."""
    return load_pretrained_word_vectors(data_dir, vectors, width).issue_vectors(
        read_issue_texts(spark, data_dir)
    )


def cls_embeddings(
    spark: SparkSession, data_dir: str, encoder: str | None = None
) -> DataFrame:
    """Compute each issue's CLS embedding with the frozen transformer in directory ``encoder``."""
    embeddings = load_frozen_encoder(spark, encoder).embed(
        training_issues(spark, data_dir)
    )
    return embeddings.select("issue_id", "embedding")


def impute_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_FROM
) -> DataFrame:
    """Impute counts with the mean and associations with the mode, adding missing indicators."""
    issues = training_issues(spark, data_dir)
    mode_columns = {"author_association": "association_missing"}
    model = FeatureImputer(MISSING_INDICATOR_COLUMNS, mode_columns).fit(
        splits.filter_created_before(issues, cutoff)
    )
    indicator_columns = MISSING_INDICATOR_COLUMNS | mode_columns
    return model.transform(issues).select(
        "issue_id", *indicator_columns, *indicator_columns.values()
    )


def standardize_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_FROM
) -> DataFrame:
    """Standardize the counts and text length to z-scores, as required by neural models."""
    issues = training_issues(spark, data_dir)
    z_score_columns = {
        "comment_count": "comment_count_z",
        "num_assignees": "assignees_z",
        "label_count": "label_count_z",
        "text_chars": "text_chars_z",
    }
    scaled = (
        ZScoreScaler(z_score_columns)
        .fit(splits.filter_created_before(issues, cutoff))
        .transform(issues)
    )
    return scaled.select("issue_id", *z_score_columns.values())


def one_hot_association(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_FROM
) -> DataFrame:
    """One-hot encode ``author_association``, reserving an extra slot for unseen values."""
    issues = training_issues(spark, data_dir)
    model = CategoryOneHotEncoder("author_association").fit(
        splits.filter_created_before(issues, cutoff)
    )
    return issues.select(
        "issue_id", model.slot().alias("slot"), model.encoded().alias("encoded")
    )


def ordered_target_encoding(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    seeds: tuple[int, ...] = target_encoding.SEEDS,
    prior_weight: float = 1.0,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Target-encode repository, author and labels, excluding each issue's own resolution time.

    Fits on the issues resolved before ``cutoff`` and saves a model for encoding later issues.
    """
    issues = training_issues(spark, data_dir)
    run = ModelRun(warehouse or Warehouse.scratch(spark), "target_statistics")
    train, _ = splits.split_temporal_holdout(issues, cutoff)
    held_out = issues.filter(
        hours_to_close().isNull() | (col("issue_closed_at") >= instant(cutoff))
    )
    path = f"{run.folder}/statistics"
    encoder = target_encoding.TargetStatisticsEncoder.gather(train, path, prior_weight)
    run.save(PipelineModel([encoder]))
    train_encodings = target_encoding.compute_ordered_encodings(
        train, seeds, prior_weight
    )
    return train_encodings.unionByName(
        target_encoding.replicate_per_seed(encoder.encodings(held_out), seeds)
    )


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Assemble the model input vector: the mean word vector followed by tabular features.

    Feature names are stored in the metadata of the ``features`` column.
    """
    encoded = load_pretrained_word_vectors(data_dir, vectors, width).transform(
        read_issue_texts(spark, data_dir)
    )
    assembled = FeatureAssembler().transform(encoded)
    feature_metadata = assembled.schema["features"].metadata
    return assembled.select(
        "issue_id",
        vector_to_array(col("features")).alias("features", metadata=feature_metadata),
        hours_to_close().alias("resolution_hours"),
    )


def split_by_repo(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[int, int, int] = (60, 20, 20),
    seed: int = splits.SEED,
) -> DataFrame:
    """Split issues into training, validation and test sets with disjoint repositories."""
    split_issues = splits.split_by_repo(training_issues(spark, data_dir), weights, seed)
    return split_issues.select("issue_id", "repo_id", "bucket", "split")


def split_by_time(
    spark: SparkSession,
    data_dir: str,
    valid_from: datetime = VALIDATION_FROM,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Split issues by creation time, masking targets still unknown at the end of their period."""
    split_issues = splits.split_by_time(
        training_issues(spark, data_dir), valid_from, test_from
    )
    return split_issues.select("issue_id", "split", "target_hidden", "target_hours")


def split_by_linked_repos(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[int, int, int] = (60, 20, 20),
    seed: int = splits.SEED,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Assign repositories linked by duplicate issue text, even transitively, to the same split.

    The run report records the fraction of issues in each split and in the largest group.
    """
    repo_splits = linked_repos.split_repo_groups(
        read_issue_texts(spark, data_dir), weights, seed
    )
    run = ModelRun(warehouse or Warehouse.scratch(spark), "linked_split")
    run.report(linked_repos.summarize_split_balance(repo_splits))
    issues = training_issues(spark, data_dir).select("issue_id", "repo_id")
    split_issues = lookup(issues, repo_splits, "repo_id", ["issue_id"])
    return split_issues.select(
        *issues.columns, "group_id", "group_repos", "group_share", "split"
    )
