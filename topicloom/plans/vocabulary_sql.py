"""DuckDB SQL equivalents of the plans in :mod:`topicloom.plans.vocabulary`."""

from topicloom.plans.inputs_sql import CUTOFF, DOCUMENT_TERMS, TERM_IDS

DICTIONARY = f"WITH {DOCUMENT_TERMS}, {TERM_IDS} SELECT * FROM dictionary"

PRUNED_DICTIONARY = f"""
WITH {DOCUMENT_TERMS}, {TERM_IDS},
kept AS (
    SELECT term, term_id AS old_id, df, cf FROM dictionary
    WHERE df >= 2 ORDER BY df DESC, old_id LIMIT 5000)
SELECT term, row_number() OVER (ORDER BY old_id) - 1 AS term_id, old_id, df, cf FROM kept
"""

EXTENDED_DICTIONARY = f"""
WITH {DOCUMENT_TERMS},
seen AS (
    SELECT term, min(id) FILTER (added_at < {CUTOFF}) AS first_old, min(id) AS first_any,
           count(DISTINCT id) AS df, count(*) AS cf
    FROM terms JOIN docs ON id = doc_id GROUP BY term)
SELECT term,
       row_number() OVER (ORDER BY first_old IS NULL, coalesce(first_old, first_any), term) - 1 AS term_id,
       first_old IS NULL AS is_new, df, cf
FROM seen
"""

MERGED_DICTIONARIES = f"""
WITH {DOCUMENT_TERMS}, {TERM_IDS},
per_collection AS (
    SELECT collection_id, term,
           row_number() OVER (PARTITION BY collection_id ORDER BY min(id), term) - 1 AS local_id,
           count(DISTINCT id) AS local_df
    FROM terms JOIN docs ON id = doc_id GROUP BY collection_id, term)
SELECT per_collection.*, term_id, df FROM per_collection JOIN dictionary USING (term)
"""

BAGS_OF_WORDS = f"""
WITH {DOCUMENT_TERMS}, {TERM_IDS},
bags AS (
    SELECT id AS doc_id, list(struct_pack(term_id, tf) ORDER BY term_id) AS bag
    FROM (SELECT id, term_id, count(*) AS tf FROM terms JOIN dictionary USING (term) GROUP BY ALL)
    GROUP BY id)
SELECT doc_id, coalesce(bag, []) AS bag, len(docs.terms) AS n_terms FROM docs LEFT JOIN bags USING (doc_id)
"""

UNKNOWN_TERM_RATES = f"""
WITH {DOCUMENT_TERMS},
known AS (SELECT DISTINCT term FROM terms JOIN docs ON id = doc_id WHERE added_at < {CUTOFF}),
uses AS (
    SELECT added_at::DATE AS added_on, doc_id, term, term IN (SELECT term FROM known) AS is_known
    FROM docs LEFT JOIN terms ON id = doc_id WHERE added_at >= {CUTOFF})
SELECT added_on, count(DISTINCT doc_id) AS n_docs, count(term) AS n_terms,
       count(term) FILTER (NOT is_known) AS n_unknown,
       count(DISTINCT term) FILTER (NOT is_known) AS n_unknown_distinct,
       count(DISTINCT doc_id) FILTER (term IS NOT NULL) - count(DISTINCT doc_id) FILTER (is_known) AS n_lost,
       n_unknown / nullif(n_terms, 0) AS unknown_share
FROM uses GROUP BY added_on
"""
