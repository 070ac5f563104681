import random
import re
from collections import Counter

import pytest

from issueclock.llm import jobs
from issueclock.llm.line_templates import find_boilerplate
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_native_plan,
    make_corpus_df,
    edge_case_rows,
    random_rows,
    random_text,
    sort_rows,
)


def collect_cleaned_rows(documents, **options):
    cleaned_df = find_boilerplate(documents, **options).remove(documents)
    assert cleaned_df.columns == [*documents.columns, "n_dropped_lines"]
    assert_native_plan(cleaned_df)
    return sort_rows(cleaned_df.select("doc_id", "text", "n_dropped_lines").collect())


def test_variable_fields_become_wildcards(spark):
    texts = [
        "Posted in News by Ann on 2024-01-05\nFirst story.\n\n1 2 3\nAccept cookies",
        "Second story.\n  Posted in News by Bo on 7/7/21\r\n4 5 6\nAccept  cookies",
        "Posted in News by Cy on 3rd\n7 8 9\nAccept cookies\nAccept cookies\nTwice only",
        "Accept cookies",
        "Posted in News we read every morning\nTwice only",
        *["One text, copied"] * 3,
    ]
    documents = make_corpus_df(spark, [(i, text, None) for i, text in enumerate(texts)])
    assert collect_cleaned_rows(documents) == [
        (0, "First story.\n\n1 2 3", 2),
        (1, "Second story.\n4 5 6", 2),
        (2, "7 8 9\nTwice only", 3),
        (3, "", 1),
        *((i, texts[i], 0) for i in range(4, 8)),
    ]
    assert sort_rows(find_boilerplate(documents).templates.collect()) == [
        ("Accept cookies", 4),
        ("Posted in News by <*> on <*>", 3),
    ]


@pytest.mark.parametrize("n_names", [2, 20])
def test_two_fields_become_wildcards_regardless_of_value_frequency(spark, n_names):
    names = [letter * 3 for letter in "abcdefghijklmnopqrst"[:n_names]]
    bylines = [f"Posted in News by {first} {last}" for first in names for last in names]
    # A rare template is still detected when it shares a leaf with a frequent one.
    frequent_lines = [
        f"Filed under Sport and then checked by {byline[18:]}" for byline in bylines
    ]
    rare_lines = [
        f"Filed under Sport for the late edition {name} team" for name in "xyz"
    ]
    lines = [*bylines, *frequent_lines, *rare_lines]
    unique_line = "Filed under Sport was a story nobody had read"
    rows = [(i, f"{line}\n{i}", None) for i, line in enumerate(lines)]
    documents = make_corpus_df(spark, [*rows, (-1, unique_line, None)])
    assert collect_cleaned_rows(documents) == sort_rows(
        [*((i, str(i), 1) for i, _, _ in rows), (-1, unique_line, 0)]
    )
    assert sort_rows(find_boilerplate(documents).templates.collect()) == [
        ("Filed under Sport and then checked by <*> <*>", n_names**2),
        ("Filed under Sport for the late edition <*> team", 3),
        ("Posted in News by <*> <*>", n_names**2),
    ]


def test_contact_details_require_exact_match_and_threshold_ignores_line_length(spark):
    # The URL and phone numbers are synthetic.
    footer = "https://example.com/privacy\nTel 555 0100"
    passage, shorter_passage, unshared_passage = (
        " ".join([word] * n) for word, n in (("a", 50), ("b", 49), ("c", 60))
    )
    texts = [
        f"One\n{footer}\n{passage}\n{shorter_passage}",
        f"Two\n{footer}\n{passage}\n{shorter_passage}",
        f"Tel 555 0101\n{footer}\n{unshared_passage}\n{unshared_passage}",
    ]
    documents = make_corpus_df(spark, [(i, text, None) for i, text in enumerate(texts)])
    boilerplate = find_boilerplate(documents)
    assert sort_rows(
        boilerplate.remove(documents).select("text", "n_dropped_lines").collect()
    ) == [
        (f"One\n{passage}\n{shorter_passage}", 2),
        (f"Tel 555 0101\n{unshared_passage}\n{unshared_passage}", 2),
        (f"Two\n{passage}\n{shorter_passage}", 2),
    ]
    assert sort_rows(boilerplate.templates.collect()) == [
        ("Tel 555 0100", 3),
        ("https://example.com/privacy", 3),
    ]


def test_removes_many_lines_from_single_document(spark):
    texts = [
        f"{word}\n" + "Read more\n" * copies
        for word, copies in zip("abc", (1, 1, 100_000))
    ]
    documents = make_corpus_df(spark, [(i, text, None) for i, text in enumerate(texts)])
    assert collect_cleaned_rows(documents) == [
        (0, "a\n", 1),
        (1, "b\n", 1),
        (2, "c\n", 100_000),
    ]


def test_boilerplate_removal_matches_brute_force(spark):
    rng = random.Random(4)
    passage = random_text(rng, 70).replace("\n", " ")
    tokens = ["a", "b", "c", "d4", "e@f", "http://g"]
    rows = edge_case_rows()
    for doc_id, text, source in random_rows(150):
        lines = [" ".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(3)]
        rows.append(
            (doc_id, "\n".join([text, *lines, *[passage] * (doc_id % 3)]), source)
        )
    expected = brute_force.remove_boilerplate({text for _, text, _ in rows}, depth=2)
    actual = collect_cleaned_rows(make_corpus_df(spark, rows), depth=2)
    assert actual == sort_rows((doc_id, *expected[text]) for doc_id, text, _ in rows)
    assert not any(passage in (text or "") for _, text, _ in actual)


def test_common_prefix_alone_is_not_a_template(spark):
    suffixes = [
        "a serious security hole",
        "a poem about rain",
        "a recipe for bread",
        "a cat",
    ]
    texts = [f"This is {suffix}" for suffix in (*suffixes, "a dog", "a bird")]
    texts += [f"Last updated on {day} May" for day in range(3)]
    documents = make_corpus_df(spark, [(i, text, None) for i, text in enumerate(texts)])
    assert [n_dropped for *_, n_dropped in collect_cleaned_rows(documents)] == [
        0
    ] * 6 + [1] * 3


def test_keep_one_retains_single_copy_of_duplicate_passage(spark):
    passage = random_text(random.Random(1), 90)
    documents = make_corpus_df(
        spark,
        [
            (i, f"{unique_line}\n{passage}", None)
            for i, unique_line in enumerate("abcd")
        ],
    )
    remaining = sorted(
        text[2:] for _, text, _ in collect_cleaned_rows(documents, keep_one=True)
    )
    assert remaining == ["", "", "", passage]


def test_line_dedup_job_preserves_sample_content(spark, large_sample_dir):
    def count_texts_per_line(documents):
        texts = {row.text for row in documents.select("text").collect()}
        return Counter(line for text in texts for line in set(text.split("\n")))

    before = count_texts_per_line(jobs.read_documents(spark, large_sample_dir))
    after = count_texts_per_line(jobs.template_line_dedup(spark, large_sample_dir))
    assert max(count for line, count in after.items() if line.strip()) < 3
    # Only template variants are removed entirely: each contains a number, email or URL, or has
    # the same word count and prefix as a retained line.
    retained_keys = {(len(words), *words[:3]) for words in map(str.split, after)}
    removed_lines = [
        line.split()
        for line in before.keys() - after
        if not re.search("[0-9@]|://", line)
    ]
    assert all((len(words), *words[:3]) in retained_keys for words in removed_lines)
    assert len(removed_lines) < 0.01 * len(before)
