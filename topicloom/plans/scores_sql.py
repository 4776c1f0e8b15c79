"""DuckDB reference queries for the plans in :mod:`topicloom.plans.scores`."""

# Use printf because, unlike round(), it rounds the exact binary value.
MEAN = "printf('%.2f', sum(score) / count(*))::DOUBLE + 0.0"

# Unpivots records(..., scores) into given(..., field_name, score) and melted, which also includes the total.
MELTED = """
given AS (
    SELECT * FROM (
        SELECT * EXCLUDE (scores),
               unnest(map_keys(scores)) AS field_name, unnest(map_values(scores)) AS score
        FROM records)
    WHERE score IS NOT NULL),
melted AS (
    SELECT * FROM given WHERE field_name <> '合計'
    UNION ALL
    SELECT * EXCLUDE (scores), '合計', coalesce(list_sum(map_values(scores)), 0)::BIGINT FROM records
)"""

SHEETS = f"records AS (SELECT * FROM score_sheets), {MELTED}"

_GRID_CTE = """
cells AS (UNPIVOT score_grid ON reading, arithmetic, science, civics INTO NAME field_name VALUE score)"""

# DuckDB's JSON parser accepts trailing commas and NaN/Infinity literals, so reject those explicitly.
_MESSAGES_CTE = r"""
screened AS MATERIALIZED (
    SELECT DISTINCT message_id, CASE WHEN json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN payload END AS body
    FROM score_feed),
members AS (
    SELECT message_id, key, type, try_cast(value::VARCHAR AS INT) AS score
    FROM screened, json_each(body) WHERE json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY message_id, key ORDER BY id DESC) = 1),
checked AS (
    SELECT message_id, bool_and(type IN ('BIGINT', 'UBIGINT') AND score IS NOT NULL) AS is_fine,
           map_from_entries(list((key, score::BIGINT))) AS found
    FROM members WHERE type <> 'NULL' GROUP BY message_id),
messages AS (
    SELECT message_id, CASE
        WHEN body IS NULL THEN 'not_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
        WHEN NOT is_fine THEN 'bad_value'
        ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN coalesce(found, map()) END AS scores
    FROM screened LEFT JOIN checked USING (message_id)
)"""

_MEANS_QUERY = (
    f"SELECT field_name, count(*) AS n, {MEAN} AS mean FROM melted GROUP BY field_name"
)

FIELD_MEANS = f"WITH {SHEETS} {_MEANS_QUERY}"

GRID_MEANS = f"""
WITH {_GRID_CTE},
melted AS (
    SELECT field_name, score FROM cells
    UNION ALL
    SELECT '合計', coalesce(list_sum([reading, arithmetic, science, civics]), 0) FROM score_grid)
{_MEANS_QUERY}
"""

FEED_MEANS = f"WITH {_MESSAGES_CTE}, records AS (SELECT * FROM messages WHERE status = 'ok'), {MELTED} {_MEANS_QUERY}"

PARSED_MESSAGES = f"WITH {_MESSAGES_CTE} SELECT * FROM messages"

SHEETS_WITH_TOTALS = """
SELECT sheet_id, map_concat(map_from_entries(others), map(['合計'], [total])) AS scores, total
FROM (
    SELECT sheet_id, coalesce(list_sum(map_values(scores)), 0)::BIGINT AS total,
           list_filter(coalesce(map_entries(scores), []),
                       lambda e: e.value IS NOT NULL AND e.key <> '合計') AS others
    FROM score_sheets)
"""

LONG_SCORES = f"""
WITH {SHEETS}, {_GRID_CTE}
SELECT 'sheet' AS origin, sheet_id AS record_id, school_id, field_name, score FROM given
UNION ALL SELECT 'grid', entry_id, school_id, field_name, score FROM cells
"""

GROUPED_SCORES = f"""
WITH {SHEETS}
SELECT school_id, exam_code, field_name, count(*) AS n, list(score ORDER BY score) AS scores
FROM given GROUP BY ALL
"""

SCHOOL_EXAM_MEANS = f"""
WITH {SHEETS}
SELECT school_id, exam_code, field_name, count(*) AS n, sum(score)::BIGINT AS score_sum, {MEAN} AS mean
FROM melted GROUP BY ALL
"""

ROLLED_UP_MEANS = f"""
WITH {SHEETS}
SELECT CASE grouping(district, school_id) WHEN 0 THEN 'school' WHEN 1 THEN 'district' ELSE 'all' END
       AS level, district, school_id, field_name, count(*) AS n, {MEAN} AS mean
FROM melted LEFT JOIN schools USING (school_id) GROUP BY field_name, ROLLUP (district, school_id)
"""

CORRECTED_SHEETS = f"""
WITH records AS (SELECT DISTINCT ON (sheet_id) sheet_id, scores FROM score_sheets), {MELTED},
winners AS (
    SELECT * FROM score_fixes
    QUALIFY row_number() OVER (PARTITION BY sheet_id, field_name ORDER BY fixed_at DESC, fix_id DESC) = 1),
merged AS (
    SELECT sheet_id, field_name, fix_id, if(fix_id IS NULL, given.score, winners.score) AS score
    FROM given FULL JOIN winners USING (sheet_id, field_name))
SELECT sheet_id,
       coalesce(map_from_entries(list((field_name, score)) FILTER (score IS NOT NULL)), map()) AS scores,
       coalesce(sum(score), 0)::BIGINT AS total, count(fix_id)::INT AS n_fixed
FROM (SELECT sheet_id FROM records) LEFT JOIN merged USING (sheet_id) GROUP BY sheet_id
"""

FIELD_SPREADS = f"""
WITH {SHEETS}
SELECT exam_code, field_name, count(*) AS n, min(score) AS lowest, max(score) AS highest,
       median(score::DOUBLE) AS median, stddev_pop(score) AS deviation
FROM melted GROUP BY ALL
"""

TOTAL_RANKS = """
WITH totals AS (
    SELECT DISTINCT sheet_id, exam_code, school_id,
           coalesce(list_sum(map_values(scores)), 0)::BIGINT AS total
    FROM score_sheets)
SELECT *, rank() OVER (PARTITION BY exam_code ORDER BY total DESC) AS exam_rank,
       rank() OVER (PARTITION BY exam_code, school_id ORDER BY total DESC) AS school_rank,
       (rank() OVER (PARTITION BY exam_code ORDER BY total) - 1)
           / count(*) OVER (PARTITION BY exam_code) AS share_below
FROM totals
"""

FIELD_CORRELATIONS = f"""
WITH records AS MATERIALIZED (SELECT row_number() OVER () AS record, scores FROM score_sheets), {MELTED}
SELECT a.field_name AS field_a, b.field_name AS field_b, count(*) AS n, CASE
    WHEN min(a.score) = max(a.score) OR min(b.score) = max(b.score) THEN NULL
    WHEN abs(corr(a.score, b.score)) < 1e-9 THEN 0
    ELSE corr(a.score, b.score) END AS correlation
FROM given a JOIN given b ON a.record = b.record AND a.field_name < b.field_name GROUP BY ALL
"""
