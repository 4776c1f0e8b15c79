"""DuckDB reference queries for the plans in :mod:`topicloom.plans.chunks`."""

from topicloom.plans.inputs_sql import DISTINCT_LINES, LINE_TERMS

_CHUNKS_CTE = """
chunks AS (
    SELECT line_id, line_no, line_no // 5 AS chunk_id, (line_no % 5)::INT AS pos,
           count(*) OVER (PARTITION BY line_no // 5)::INT AS chunk_size
    FROM (SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS line_no FROM lines)
)"""

CHUNKS = f"WITH {DISTINCT_LINES}, {_CHUNKS_CTE} SELECT * FROM chunks"

RUNNING_LENGTHS = f"""
WITH {DISTINCT_LINES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY line_id) - 1 AS n FROM lines)
SELECT source_id, n // 5 AS chunk_id, (n % 5)::INT AS pos, line_id,
       sum(length(text)) OVER (PARTITION BY source_id, n // 5 ORDER BY n)::BIGINT AS running_chars
FROM numbered
"""

CHUNK_WEIGHTS = f"""
WITH {LINE_TERMS}, {_CHUNKS_CTE},
counts AS (
    SELECT chunk_id, chunk_size, line_id, term, count(*) AS tf
    FROM terms JOIN chunks ON id = line_id GROUP BY ALL),
dictionary AS (
    SELECT chunk_id, term, count(*) AS df,
           row_number() OVER (PARTITION BY chunk_id ORDER BY min(line_id), term) - 1 AS term_id
    FROM counts GROUP BY chunk_id, term),
raw AS (
    SELECT *, tf * log2(chunk_size / df) AS raw_weight
    FROM counts JOIN dictionary USING (chunk_id, term) WHERE df < chunk_size)
SELECT line_id, term, chunk_id, term_id, df,
       raw_weight / sqrt(sum(raw_weight * raw_weight) OVER (PARTITION BY line_id)) AS weight
FROM raw
"""
