"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
failures AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
),
marks AS (
    SELECT doc_id, bool_or(quality = 1) AS is_good, bool_or(toxic = 1) AS is_toxic
    FROM labels GROUP BY doc_id
),
counted AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (is_good) AS good,
        count(*) FILTER (is_toxic) AS toxic
    FROM failures LEFT JOIN marks USING (doc_id) GROUP BY part, failed
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
steps AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS places(step)
    WHERE list_unique([a.l, b.l, c.l, d.l, e.l]) = 5
),
outcomes AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM counted, steps
),
totals AS (
    SELECT part, filter_order, step, letter,
        sum(if(arrives AND NOT fails, n, 0))::BIGINT AS kept,
        sum(if(arrives AND fails, n, 0))::BIGINT AS removed,
        sum(if(NOT arrives AND fails, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(arrives AND fails, good, 0))::BIGINT AS good_lost,
        sum(if(arrives AND fails, toxic, 0))::BIGINT AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM totals
"""
