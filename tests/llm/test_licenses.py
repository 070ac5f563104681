import random
import re
import time

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from issueclock.llm.license_rules import (
    FAMILY_SIGNATURES,
    SIGNATURES,
    Priority,
    parse_signatures,
)
from issueclock.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_native_plan,
    make_corpus_df,
    edge_case_rows,
    split_normalized_words,
    sort_rows,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo: CC BY. Text: cc-by-sa": ["cc-by", "cc-by-sa"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License. All rights reserved.": ["mit", "proprietary"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2\n"
    " * of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font "
    "Software": ["ofl"],
    "This is not licensed under the MIT License.": [],
    "Tous droits réservés": ["proprietary"],
    "mit license mit license, MIT\nLICENSE": ["mit"] * 3,
    "Wir gehen mit dem Hund; summit license, mit licenses, MİT license, mit license": [],
}


def test_notices_resolve_to_most_specific_label(spark):
    scanned_df = scan_licenses(
        make_corpus_df(spark, [(i, text, None) for i, text in enumerate(NOTICES)])
    )
    rows = sorted(scanned_df.collect())
    assert (
        dict(zip(NOTICES, ([d.label for d in row.detections] for row in rows)))
        == NOTICES
    )
    assert all((0 < row.score <= 1) == bool(row.detections) for row in rows)
    assert_native_plan(scanned_df)
    assert "Exchange" not in scanned_df._jdf.queryExecution().executedPlan().toString()


def test_prefilter_has_no_false_negatives(spark):
    keywords = " ".join(signature.keyword for signature in SIGNATURES)
    rows = [
        *edge_case_rows(),
        (30, "\n".join(NOTICES), None),
        (31, keywords, None),
        (32, "CC BY " * 2_000, None),
    ]
    expected = []
    for doc_id, text, _ in rows:
        words = split_normalized_words(text)
        normalized = " ".join(words)
        matches = [
            (
                normalized.count(" ", 0, match.start()),
                match[0].count(" ") + 1,
                rule_index,
            )
            for rule_index, signature in enumerate(SIGNATURES)
            for match in re.finditer(
                f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
            )
        ]
        family_matches = [
            (start, SIGNATURES[i].label)
            for start, _, i in matches
            if SIGNATURES[i] in FAMILY_SIGNATURES
        ]
        assert sorted(family_matches) == sorted(brute_force.find_license_phrases(text))
        expected.append((doc_id, len(words), sorted(matches)))
    actual = scan_licenses(make_corpus_df(spark, rows)).collect()
    assert sort_rows(
        (*row[:2], sorted(m[:3] for m in row.matches)) for row in actual
    ) == sort_rows(expected)


def test_every_keyword_is_required_by_its_pattern():
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:
        top_level_pattern = signature.pattern
        while (
            stripped := re.sub(r"\([^()]*\)", " ", top_level_pattern)
        ) != top_level_pattern:
            top_level_pattern = stripped
        assert "|" not in top_level_pattern
        assert signature.keyword in re.findall(r"\w+", top_level_pattern), signature


def test_partial_overlaps_resolve_by_priority_and_ties_by_rule_order(spark):
    rules = [
        *parse_signatures(
            Priority.NAME, "first <a> b\nsecond a <b>\nlate <c> d\nequal <d> e"
        ),
        *parse_signatures(Priority.VERSION, "high <b> c"),
    ]
    documents = make_corpus_df(
        spark, [(1, "a b", None), (2, "a b c d", None), (3, "c d e", None)]
    )
    labels = [
        [d.label for d in row.detections]
        for row in sorted(scan_licenses(documents, rules).collect())
    ]
    assert labels == [["first"], ["high"], ["late", "equal"]]


def resolve_overlaps(matches):
    selected = []
    for match in sorted(matches, key=lambda m: (m.first_word, -m.n_words, m.rule)):
        last_end = selected[-1].first_word + selected[-1].n_words if selected else 0
        if match.first_word >= last_end:
            selected.append(match)
        elif (
            match.first_word + match.n_words > last_end
            and match.priority >= selected[-1].priority
        ):
            selected[-1:] = (
                [match]
                if match.priority > selected[-1].priority
                else [selected[-1], match]
            )
    return [match for match in selected if match.label]


def test_overlap_suppression_matches_reference_sweep(spark):
    rng = random.Random(3)
    rules = [
        *parse_signatures(Priority.FAMILY, "one <a>\nthree <a> b c"),
        *parse_signatures(Priority.NAME, "two <b> c\nback <c> a\nfive <c> c c c c"),
        *parse_signatures(Priority.VERSION, "high <c> b"),
    ]
    rows = [(n, " ".join(rng.choices("abccx", k=n)), None) for n in range(120)]
    for row in scan_licenses(make_corpus_df(spark, rows), rules).collect():
        assert row.detections == resolve_overlaps(row.matches)


def test_every_signature_matches_its_generated_notice(spark):
    generate_only = settings(phases=[Phase.generate], database=None, derandomize=True)
    notices = [
        find(
            st.from_regex(signature.pattern, fullmatch=True),
            lambda text: text == " ".join(split_normalized_words(text)),
            settings=generate_only,
        )
        for signature in SIGNATURES
    ]
    for row in scan_licenses(
        make_corpus_df(spark, [(*row, None) for row in enumerate(notices)])
    ).collect():
        assert row.doc_id in [match.rule for match in row.matches], notices[row.doc_id]
        assert row.detections == resolve_overlaps(row.matches)


def test_scans_document_with_many_notices_within_time_limit(spark):
    start_time = time.monotonic()
    scanned_df = scan_licenses(
        make_corpus_df(spark, [(1, "CC BY-NC " * 100_000, None)])
    )
    assert scanned_df.selectExpr("size(detections)").first()[0] == 100_000
    assert time.monotonic() - start_time < 120
