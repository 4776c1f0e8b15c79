"""DuckDB SQL equivalents of the plans in :mod:`topicloom.plans.weights`."""

from topicloom.plans.inputs_sql import (
    CUTOFF,
    DOCUMENT_WEIGHTS,
    LINE_TERMS,
    SEARCH_WEIGHTS,
    TERM_IDS,
    TERMS,
    WEIGHTS,
)

IDF = f"WITH {DOCUMENT_WEIGHTS} SELECT * FROM model"

TFIDF = f"WITH {DOCUMENT_WEIGHTS} SELECT id AS doc_id, term, tf, weight FROM weights"

NEW_LINE_WEIGHTS = f"""
WITH {LINE_TERMS}, training AS (SELECT line_id AS id FROM lines WHERE received_at < {CUTOFF}), {WEIGHTS}
SELECT id AS line_id, term, tf, weight FROM weights ANTI JOIN training USING (id)
"""

EXPORTED_VECTORS = f"""
WITH {DOCUMENT_WEIGHTS}, {TERM_IDS},
packed AS (
    SELECT id AS doc_id, list(struct_pack(term_id, weight) ORDER BY term_id) AS vector
    FROM weights JOIN dictionary USING (term) GROUP BY id)
SELECT unnest(['parquet', 'json']) AS file_format, doc_id, coalesce(vector, []) AS vector
FROM docs LEFT JOIN packed USING (doc_id)
"""

DOCUMENT_KEYWORDS = f"""
WITH texts AS (SELECT doc_id AS id, text FROM documents), {TERMS},
training AS (SELECT id FROM texts), {WEIGHTS}
SELECT id AS doc_id,
       row_number() OVER (PARTITION BY id ORDER BY round(weight, 9) DESC, term)::INT AS rank,
       term, weight
FROM weights WHERE term <> '' QUALIFY rank <= 5
"""

COLLECTION_KEYWORDS = f"""
WITH {DOCUMENT_WEIGHTS},
sizes AS (SELECT collection_id, count(*) AS size FROM docs GROUP BY ALL),
scored AS (
    SELECT collection_id, term, sum(weight) / any_value(size) AS score, count(*) AS n_docs
    FROM weights JOIN docs ON id = doc_id JOIN sizes USING (collection_id) GROUP BY ALL)
SELECT collection_id,
       row_number() OVER (PARTITION BY collection_id ORDER BY round(score, 9) DESC, term)::INT AS rank,
       term, score, n_docs
FROM scored QUALIFY rank <= 10
"""

INVERTED_INDEX = f"""
WITH {DOCUMENT_WEIGHTS},
placed AS (
    SELECT term, id AS doc_id, tf, count(*) OVER (PARTITION BY term) AS df,
           (row_number() OVER (PARTITION BY term ORDER BY id) - 1) // 500 AS block_no
    FROM counts)
SELECT term, block_no, df, list(struct_pack(doc_id, tf) ORDER BY doc_id) AS postings
FROM placed GROUP BY ALL
"""

SEARCH_RESULTS = f"""
WITH {DOCUMENT_WEIGHTS}, {SEARCH_WEIGHTS},
scored AS (
    SELECT search_id, id AS doc_id, sum(weight * search_weight) AS score
    FROM weights JOIN searches USING (term) GROUP BY ALL)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scored QUALIFY rank <= 10
"""

RELATED_DOCUMENTS = f"""
WITH {DOCUMENT_WEIGHTS},
filed AS (SELECT doc_id, collection_id, term, weight FROM weights JOIN docs ON id = doc_id),
scored AS (
    SELECT a.doc_id, b.doc_id AS other_id, sum(a.weight * b.weight) AS score
    FROM filed a JOIN filed b USING (collection_id, term) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, other_id)::INT AS rank,
       other_id, score
FROM scored QUALIFY rank <= 3
"""

TYPICALITY = f"""
WITH {DOCUMENT_WEIGHTS},
filed AS (SELECT doc_id, collection_id, term, weight FROM weights JOIN docs ON id = doc_id),
centres AS (
    SELECT collection_id, term,
           sum(weight) / sqrt(sum(pow(sum(weight), 2)) OVER (PARTITION BY collection_id)) AS centre
    FROM filed GROUP BY collection_id, term),
scored AS (
    SELECT doc_id, collection_id, coalesce(sum(weight * centre), 0) AS score
    FROM docs LEFT JOIN filed USING (doc_id, collection_id)
    LEFT JOIN centres USING (collection_id, term) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY round(score, 9) DESC, doc_id)::INT AS rank
FROM scored
"""
