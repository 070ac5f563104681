"""Tests for grouping repositories by shared issue text, against a union-find reference."""

import random

import pytest

from issueclock.operators.components import connected_components
from issueclock.operators.linked_repos import group_linked_repos
from issueclock.plans import features
from tests.support import hostile, scores
from tests.support.builders import make_issue, make_issues_df


def union_find(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def test_long_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    result_df = connected_components(
        spark.createDataFrame(zip(chain, chain[1:]), "a long, b long")
    )
    assert dict(result_df.collect()) == dict.fromkeys(range(-99, 100), -100)


def test_links_repos_only_when_title_and_body_tokens_match(spark):
    texts = {
        1: ("It fails!", "On START"),
        2: ("it  fails", "on-start."),
        3: ("it fails on", "start"),
        4: ("it fails on start", None),
        5: ("IT FAILS ON START", "?!"),
        6: (None, "..."),
        7: ("", None),
        8: ("itfails", "on start"),
    }
    rows = [
        make_issue(n, title, 1, issue_body=body, repo_id=n)
        for n, (title, body) in texts.items()
    ]
    groups = dict(
        group_linked_repos(make_issues_df(spark, rows))
        .select("repo_id", "group_id")
        .collect()
    )
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}


def test_split_prevents_text_leakage_and_reports_largest_group(
    spark, tmp_path, warehouse
):
    randrange = random.Random(2).randrange
    rows = [
        make_issue(n, f"text {randrange(900)}", 1, repo_id=randrange(300))
        for n in range(400)
    ]
    rows += [
        make_issue(n, "Bump the version", None, repo_id=n % 50) for n in range(400, 600)
    ]
    data_dir = hostile.write_tables(tmp_path, {"training_issues": rows})
    result = features.split_by_linked_repos(
        spark, data_dir, (1, 1, 1), 7, warehouse
    ).toPandas()

    title_repos = [(row["issue_title"], row["repo_id"]) for row in rows]
    edges = [
        (a, b) for title, a in title_repos for other, b in title_repos if title == other
    ]
    groups = union_find({row["repo_id"] for row in rows}, edges)
    assert len(result) == 600 and result.group_id.equals(result.repo_id.map(groups))
    titles = result.issue_id.map(lambda issue_id: rows[issue_id]["issue_title"])
    assert result.split.groupby(titles).nunique().max() == 1
    report = scores.run_report(warehouse)
    assert (
        report["largest_group_share"]
        == result.group_id.value_counts().max() / 600
        > 1 / 3
    )
    assert report["split_shares"] == pytest.approx(
        (result.split.value_counts() / 600).to_dict()
    )
