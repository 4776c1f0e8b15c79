"""DuckDB SQL equivalents of the plans in :mod:`topicloom.plans.terms`."""

from topicloom.plans.inputs_sql import (
    DISTINCT_LINES,
    EXCLUDED_WORDS,
    LINE_TERMS,
    PUNCTUATION,
    STEMS,
    TOKEN_DOCUMENTS,
    TOKENS,
)

LINE_TOKENS = f"""
WITH {DISTINCT_LINES}, texts AS (SELECT line_id AS id, text FROM lines), {TOKENS}
SELECT id AS line_id, coalesce(list(token ORDER BY pos) FILTER (token IS NOT NULL), []) AS tokens
FROM texts LEFT JOIN tokens USING (id) GROUP BY id
"""

TRIMMED_TOKENS = f"""
WITH {TOKEN_DOCUMENTS}
SELECT doc_id, list_transform(terms, lambda t: trim(t, {PUNCTUATION})) AS tokens,
       len(list_filter(terms, lambda t: trim(t, {PUNCTUATION}) <> t))::INT AS n_changed
FROM docs
"""

STEMMED_TOKENS = f"""
WITH {TOKEN_DOCUMENTS},
words AS (SELECT doc_id, unnest(terms) AS word, generate_subscripts(terms, 1) AS pos FROM docs),
{STEMS}
SELECT doc_id, coalesce(list(stem ORDER BY pos) FILTER (stem IS NOT NULL), []) AS stems
FROM docs LEFT JOIN words USING (doc_id) LEFT JOIN stems USING (word) GROUP BY doc_id
"""

TOKENS_WITHOUT_STOP_WORDS = f"""
WITH {TOKEN_DOCUMENTS}, {EXCLUDED_WORDS}
SELECT doc_id, list_filter(terms, lambda t: NOT list_contains(words, t)) AS tokens,
       (len(terms) - len(tokens))::INT AS n_removed
FROM (SELECT *, (SELECT list(word) FROM excluded) AS words FROM docs)
"""

NORMALIZED_TERMS = f"""
WITH {LINE_TERMS}
SELECT id AS line_id, coalesce(list(term ORDER BY pos) FILTER (term IS NOT NULL), []) AS terms
FROM texts LEFT JOIN terms USING (id) GROUP BY id
"""

CLEAN_TERMS = f"""
WITH {DISTINCT_LINES}, texts AS (SELECT line_id AS id, text FROM lines), {TOKENS}, {EXCLUDED_WORDS},
words AS (
    SELECT id, pos, lower(trim(token, {PUNCTUATION})) AS word FROM tokens
    WHERE word <> '' AND word NOT IN (SELECT word FROM excluded)),
{STEMS}
SELECT id AS line_id, coalesce(list(stem ORDER BY pos) FILTER (stem IS NOT NULL), []) AS terms
FROM texts LEFT JOIN words USING (id) LEFT JOIN stems USING (word) GROUP BY id
"""

STEM_FAMILIES = f"""
WITH texts AS (SELECT doc_id AS id, text FROM documents), {TOKENS},
words AS (SELECT id, trim(token, {PUNCTUATION}) AS word FROM tokens WHERE word <> ''), {STEMS},
forms AS (SELECT word, count(*) AS uses FROM words GROUP BY word)
SELECT stem, count(*) AS n, count(DISTINCT word) AS n_forms, count(DISTINCT id) AS n_docs,
       first(word ORDER BY uses DESC, word) AS top_form
FROM words JOIN stems USING (word) JOIN forms USING (word) GROUP BY stem
"""

SOURCE_PROFILES = f"""
WITH {LINE_TERMS},
per_line AS (
    SELECT source_id, line_id, count(term) AS n FROM lines LEFT JOIN terms ON id = line_id GROUP BY ALL),
per_term AS (SELECT source_id, term, count(*) AS n FROM lines JOIN terms ON id = line_id GROUP BY ALL)
SELECT source_id, count(*) AS n_lines, count(*) FILTER (n = 0) AS n_termless, sum(n)::BIGINT AS n_terms,
       (SELECT count(*) FROM per_term t WHERE t.source_id = l.source_id) AS n_distinct,
       (SELECT count(*) FROM per_term t WHERE t.source_id = l.source_id AND t.n = 1) AS n_once,
       max(n) AS max_terms
FROM per_line l GROUP BY source_id
"""
