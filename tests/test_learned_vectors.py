"""Tests that fitting word vectors keeps each issue's tokens in its input partition."""

from pyspark.sql.functions import spark_partition_id

from issueclock.models.embeddings import RandomIndexingWordVectors
from tests.support.builders import make_issue, make_issues_df


def test_context_aggregation_uses_input_partitioning(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [make_issue(n, f"crash w{n % 7} w{n % 11}", 1) for n in range(200)]
    issues = make_issues_df(spark, rows).repartition(4)
    partition_ids = []
    original_contexts = RandomIndexingWordVectors._contexts

    def spy_on_contexts(self, tokens_df):
        partitions_df = tokens_df.select(
            "issue_id", spark_partition_id().alias("task")
        ).distinct()
        partition_ids.extend(row.task for row in partitions_df.collect())
        return original_contexts(self, tokens_df)

    monkeypatch.setattr(RandomIndexingWordVectors, "_contexts", spy_on_contexts)
    RandomIndexingWordVectors(width=4).fit(issues)
    assert (len(partition_ids), len(set(partition_ids))) == (200, 4)
