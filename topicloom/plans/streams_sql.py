"""DuckDB reference queries for the plans in :mod:`topicloom.plans.streams`."""

from topicloom.plans.inputs_sql import (
    CUTOFF,
    DOCUMENT_TERMS,
    LINE_TERMS,
    SEARCH_WEIGHTS,
    WEIGHTS,
)
from topicloom.plans.scores_sql import MEAN, MELTED, SHEETS

RUNNING_MEANS = f"""
WITH {SHEETS}
SELECT field_name, count(*) AS n, sum(score)::BIGINT AS score_sum, {MEAN} AS mean
FROM melted GROUP BY field_name
"""

DAILY_MEANS = f"""
WITH records AS (
    SELECT DISTINCT ON (sheet_id) taken_at::DATE AS taken_on, scores FROM score_sheets
    WHERE received_at <= taken_at + INTERVAL 72 HOURS), {MELTED}
SELECT taken_on, field_name, count(*) AS n, {MEAN} AS mean FROM melted GROUP BY ALL
"""

TERM_FREQUENCIES = f"""
WITH {LINE_TERMS}
SELECT term, count(DISTINCT id) AS df, count(*) AS cf, log2((SELECT count(*) FROM lines) / df) AS idf
FROM terms GROUP BY term
"""

SEARCH_ALERTS = f"""
WITH {DOCUMENT_TERMS}, training AS (SELECT doc_id AS id FROM docs WHERE added_at < {CUTOFF}),
{WEIGHTS}, {SEARCH_WEIGHTS}
SELECT search_id, doc_id, added_at, sum(weight * search_weight) AS score
FROM weights JOIN searches USING (term) JOIN docs ON id = doc_id
WHERE added_at >= {CUTOFF} GROUP BY ALL HAVING round(score, 9) >= 0.1
"""
