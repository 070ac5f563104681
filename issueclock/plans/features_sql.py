"""DuckDB SQL equivalents of the feature jobs."""

from issueclock.plans.shared_sql import (
    FACT_CTES,
    ISSUES_CTE,
    TEXT_CHARS,
    hours_class,
    label_names,
    words,
)

_TRAINING_CTE = f"{ISSUES_CTE}, training AS (SELECT * FROM issues WHERE created < TIMESTAMP '2023-10-01')"

ISSUE_DATASET = f"""
WITH {FACT_CTES}
SELECT issue_id, repo_id, issue_title, issue_body, author_association,
    issue_creator.is_bot AS is_bot, issue_comment_count, num_assignees,
    coalesce(len(labels), 0)::INT AS label_count, milestone IS NOT NULL AS has_milestone,
    {TEXT_CHARS} AS text_chars, issue_created_at,
    (isodow(issue_created_at) - 1)::INT AS weekday_opened,
    hour(issue_created_at)::INT AS hour_opened,
    hours AS resolution_hours, {hours_class("hours")} AS resolution_class
FROM openings
JOIN (SELECT issue_id, hours FROM latest) USING (issue_id)
LEFT JOIN (SELECT DISTINCT id AS issue_id, repo_id FROM dim_issue) USING (issue_id)
"""

ENGINEERED_FEATURES = f"""
WITH {ISSUES_CTE}
SELECT issue_id,
    coalesce(length(issue_title), 0)::INT AS title_chars,
    coalesce(length(issue_body), 0)::INT AS body_chars,
    len({words("issue_title")})::INT AS title_tokens,
    len({words("issue_body")})::INT AS body_tokens,
    weekday::INT AS weekday_opened, label_count::INT AS label_count,
    (label_count > 0)::INT AS has_labels,
    list_contains({label_names("labels")}, 'bug')::INT AS label_bug,
    list_contains({label_names("labels")}, 'enhancement')::INT AS label_enhancement,
    list_contains({label_names("labels")}, 'question')::INT AS label_question,
    coalesce(num_assignees, 0) AS assignee_count
FROM issues
"""

REPO_HISTORY = f"""
WITH {ISSUES_CTE},
seen AS (
    SELECT i.issue_id, i.repo_id, count(p.issue_id) AS prior_opened,
        count(p.hours) FILTER (p.closed < i.created) AS prior_resolved,
        avg(p.hours) FILTER (p.closed < i.created) AS prior_mean_hours,
        count(*) FILTER (p.created >= i.created - INTERVAL 168 HOUR) AS opened_last_7d
    FROM issues i LEFT JOIN issues p ON p.repo_id = i.repo_id AND p.created < i.created
    GROUP BY i.issue_id, i.repo_id
)
SELECT issue_id, repo_id, prior_opened, prior_resolved,
    prior_opened - prior_resolved AS prior_open, prior_mean_hours, opened_last_7d
FROM seen
"""

_VOCABULARY_CTE = f"""
{_TRAINING_CTE},
frequencies AS (
    SELECT term, count(*) AS doc_freq
    FROM (SELECT unnest(list_distinct(tokens)) AS term FROM training) GROUP BY term
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY doc_freq DESC, term) - 1)::INT AS term_index,
        doc_freq, ln(((SELECT count(*) FROM training) + 1) / (doc_freq + 1)) AS idf
    FROM frequencies WHERE doc_freq >= 2 QUALIFY term_index < 1000
)"""

TFIDF_VOCABULARY = f"WITH {_VOCABULARY_CTE} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"""
WITH {_VOCABULARY_CTE}
SELECT issue_id, term, term_index, count(*)::INT AS term_count, count(*) * idf AS weight
FROM (SELECT issue_id, unnest(tokens) AS term FROM issues) JOIN vocabulary USING (term)
GROUP BY issue_id, term, term_index, idf
"""

_VECTOR_MEAN_EXPRS = ", ".join(
    f"coalesce(avg(vector[{index}]::DOUBLE), 0)" for index in range(1, 51)
)

_EMBEDDINGS_CTE = f"""
{ISSUES_CTE},
sound AS (
    SELECT * FROM word_vectors
    WHERE len(vector) = 50 AND len([x FOR x IN vector IF isfinite(x)]) = 50
),
known AS (
    SELECT issue_id, vector
    FROM (SELECT issue_id, unnest(tokens) AS word FROM issues) JOIN sound USING (word)
),
embedded AS (
    SELECT issue_id, count(vector)::INT AS known_tokens, [{_VECTOR_MEAN_EXPRS}] AS mean
    FROM issues LEFT JOIN known USING (issue_id) GROUP BY issue_id
)"""

MEAN_WORD_VECTORS = f"""
WITH {_EMBEDDINGS_CTE}
SELECT issue_id, len(tokens)::INT AS token_count, known_tokens, mean AS vector
FROM issues JOIN embedded USING (issue_id)
"""

FEATURE_VECTORS = f"""
WITH {_EMBEDDINGS_CTE}
SELECT issue_id,
    mean || [
        coalesce(issue_comment_count, 0), coalesce(num_assignees, 0), label_count, text_chars,
        weekday
    ]::DOUBLE[] AS features,
    hours AS resolution_hours
FROM issues JOIN embedded USING (issue_id)
"""

_CATEGORIES_CTE = f"""
{_TRAINING_CTE},
categories AS (
    SELECT author_association,
        row_number() OVER (ORDER BY count(*) DESC, author_association) - 1 AS place
    FROM training WHERE author_association IS NOT NULL GROUP BY author_association
)"""

IMPUTED_FEATURES = f"""
WITH {_CATEGORIES_CTE}
SELECT issue_id,
    coalesce(i.issue_comment_count, (SELECT avg(issue_comment_count) FROM training))
        AS issue_comment_count,
    coalesce(i.num_assignees, (SELECT avg(num_assignees) FROM training)) AS num_assignees,
    coalesce(i.author_association, (SELECT author_association FROM categories WHERE place = 0))
        AS author_association,
    (i.issue_comment_count IS NULL)::INT AS comment_count_missing,
    (i.num_assignees IS NULL)::INT AS assignees_missing,
    (i.author_association IS NULL)::INT AS association_missing
FROM issues i
"""


def _z_score(column: str) -> str:
    return f"""CASE WHEN {column} IS NOT NULL THEN coalesce(
        ({column} - (SELECT avg({column}) FROM training))
            / nullif((SELECT stddev_samp({column}) FROM training), 0),
        0
    ) END"""


Z_SCORES = f"""
WITH {_TRAINING_CTE}
SELECT issue_id,
    {_z_score("issue_comment_count")} AS comment_count_z,
    {_z_score("num_assignees")} AS assignees_z,
    {_z_score("label_count")} AS label_count_z,
    {_z_score("text_chars")} AS text_chars_z
FROM issues
"""

ONE_HOT_ASSOCIATION = f"""
WITH {_CATEGORIES_CTE},
slotted AS (
    SELECT issue_id, place, (SELECT count(*) FROM categories) AS spare
    FROM issues LEFT JOIN categories USING (author_association)
)
SELECT issue_id, coalesce(place, spare)::INT AS slot,
    [(n = coalesce(place, spare))::INT FOR n IN range(spare + 1)] AS encoded
FROM slotted
"""

REPO_SPLITS = """
SELECT issue_id, repo_id,
    (('0x' || left(md5('42:' || repo_id), 8))::BIGINT % 100)::INT AS bucket,
    CASE WHEN bucket < 60 THEN 'train' WHEN bucket < 80 THEN 'validation' ELSE 'test' END AS split
FROM training_issues
"""

TIME_SPLITS = f"""
WITH {ISSUES_CTE}
SELECT issue_id,
    CASE WHEN created < TIMESTAMP '2023-08-01' THEN 'train'
        WHEN created < TIMESTAMP '2023-10-01' THEN 'validation' ELSE 'test' END AS split,
    hours IS NOT NULL AND (
        split = 'train' AND closed >= TIMESTAMP '2023-08-01'
        OR split = 'validation' AND closed >= TIMESTAMP '2023-10-01'
    ) AS target_hidden,
    CASE WHEN NOT target_hidden THEN hours END AS target_hours
FROM issues
"""

TRAINING_TABLE = f"""
WITH {FACT_CTES}
SELECT issue_id, repo_id, o.issue_title, o.issue_body, o.author_association, o.issue_creator,
    o.issue_comment_count, o.num_assignees, o.labels, o.milestone, o.issue_created_at,
    CASE WHEN l.issue_state = 'closed' THEN l.issue_closed_at END AS issue_closed_at
FROM openings o JOIN latest l USING (issue_id)
JOIN (SELECT DISTINCT id AS issue_id, repo_id FROM dim_issue) USING (issue_id)
WHERE repo_id IS NOT NULL AND o.issue_created_at IS NOT NULL
"""

ORDERED_TARGET_STATISTICS = f"""
WITH {ISSUES_CTE},
drawn AS (
    SELECT seed, issue_id, repo_id, issue_creator.id AS author_id, labels,
        CASE WHEN closed < TIMESTAMP '2023-10-01' THEN ln(1 + hours) END AS target,
        if(target IS NULL, 'last', md5(seed || ':' || issue_id)) AS draw
    FROM issues, (VALUES (42), (43)) AS seeds(seed)
),
placed AS (
    SELECT *, coalesce(avg(target) OVER (
        PARTITION BY seed ORDER BY draw ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS mean_so_far
    FROM drawn
),
entries AS (
    SELECT *, 'repo' AS field, repo_id::VARCHAR AS category FROM placed
    UNION ALL SELECT *, 'author', author_id::VARCHAR FROM placed
    UNION ALL SELECT *, 'label', unnest(list_distinct([entry.name FOR entry IN labels])) FROM placed
)
SELECT seed, issue_id, field, category, count(target) OVER history AS history_issues,
    (coalesce(sum(target) OVER history, 0) + mean_so_far) / (count(target) OVER history + 1)
        AS encoded
FROM entries WHERE category IS NOT NULL
WINDOW history AS (
    PARTITION BY seed, field, category ORDER BY draw
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

LINKED_REPO_SPLITS = f"""
WITH RECURSIVE
texts AS (
    SELECT DISTINCT repo_id, {words("lower(issue_title)")} AS title,
        {words("lower(issue_body)")} AS body
    FROM training_issues
),
links AS (
    SELECT DISTINCT a.repo_id, b.repo_id AS other
    FROM texts a JOIN texts b USING (title, body) WHERE len(title) + len(body) > 0
),
reach AS (
    SELECT repo_id AS origin, repo_id FROM texts
    UNION SELECT origin, other FROM reach JOIN links USING (repo_id)
),
linked AS (
    SELECT repo_id, min(origin) AS group_id, count(*) AS group_repos,
        ('0x' || md5('42:' || min(origin))[:8])::BIGINT % 100 AS bucket
    FROM reach GROUP BY repo_id
)
SELECT issue_id, repo_id, group_id, group_repos,
    count(*) OVER (PARTITION BY group_id) / count(*) OVER () AS group_share,
    CASE WHEN bucket < 60 THEN 'train' WHEN bucket < 80 THEN 'validation' ELSE 'test' END AS split
FROM training_issues JOIN linked USING (repo_id)
"""
