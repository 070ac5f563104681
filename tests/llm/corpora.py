"""Small test corpora. All text is synthetic."""

import os
import random
import re

SCHEMA = "doc_id long, text string, source string"

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "size key row found new cell before total shard slot weight target taken cut signals quality "
    "kept n_words words spans counts node root rows stays leaf line numbers n text_key content"
).split() + ["odd.name"]

_SYLLABLES = (
    "an ber co del en fa gui ho is ja ke lo mu ñe or pé qui ra so tü un ve".split()
)


def vocabulary(size, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


_WORDS = vocabulary(5_000)


def random_text(rng, n_words):
    """Generate ``n_words`` synthetic words, formatted as a few sentences per line."""
    sentences = []
    while n_words > 0:
        words = rng.choices(_WORDS, k=min(n_words, rng.randint(6, 14)))
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= len(words)
    return "".join(sentences).rstrip()


def edge_case_rows():
    """Return edge cases: nulls per column, empty, blank and long texts, duplicate rows and ids."""
    rng = random.Random(7)
    duplicate_row = (20, random_text(rng, 60), "web")
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\r\n\x0b\x0c ", "books"),
        (4, "one", None),
        (5, random_text(rng, 80), None),
        (6, random_text(rng, 40_000), "books"),
        (7, "x" * 5_000, "web"),
        (8, "la " * 3_000, "web"),
        (9, "İK ſ 😀 ÉCOLE école\x00 é 日本語 \x1c\x85 it's  two\n\n end ", "wiki"),
        (None, random_text(rng, 50), "web"),
        (None, None, None),
        duplicate_row,
        duplicate_row,
        (21, random_text(rng, 30), "wiki"),
        (21, random_text(rng, 35), "wiki"),
        (-(2**63), random_text(rng, 25), ""),
    ]


def random_rows(count, first_id=100, seed=1):
    rng = random.Random(seed)
    sources = ["web"] * 6 + ["books", "books", "wiki", "Zines"]
    return [
        (first_id + n, random_text(rng, rng.randint(30, 200)), rng.choice(sources))
        for n in range(count)
    ]


def make_corpus_df(spark, rows, clashing=True):
    extra_columns = CONFLICTING_COLUMNS if clashing else []
    schema = ", ".join([SCHEMA, *(f"`{name}` string" for name in extra_columns)])
    return spark.createDataFrame([(*row, *extra_columns) for row in rows], schema)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow(?!Stream)|Cartesian|NestedLoop", plan)
