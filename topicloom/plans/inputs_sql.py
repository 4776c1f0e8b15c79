"""DuckDB SQL fragments, mostly common table expressions (CTEs), shared by the other ``*_sql`` modules."""

CUTOFF = "TIMESTAMP '2025-03-01'"

DISTINCT_LINES = """
lines AS (SELECT DISTINCT line_id, source_id, received_at, coalesce(text, '') AS text FROM corpus_lines)"""

TOKEN_DOCUMENTS = """
docs AS (
    SELECT doc_id, collection_id, added_at,
           coalesce(list_filter(tokens, lambda t: t IS NOT NULL), []) AS terms
    FROM token_docs
)"""

CURRENT_FILES = """
files AS (
    SELECT * FROM stored_files
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
)"""

PUNCTUATION = r"""$q$!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~$q$"""

EXCLUDED_WORDS = f"""
excluded AS (
    SELECT word FROM stop_words WHERE list_name = 'english'
    UNION SELECT unnest(string_split('abcdefghijklmnopqrstuvwxyz0123456789' || {PUNCTUATION}, ''))
    UNION SELECT '``'
)"""

# Tokenizer: reads texts(id, text) and defines tokens(id, pos, token).
TOKENS = r"""
spaced1 AS (SELECT id, regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g') AS t FROM texts),
spaced2 AS (
    SELECT id, regexp_replace(t, $q$([^.])\.([\])}>"'»”’]*)( |$)$q$, '\1 . \2 ', 'g') AS t FROM spaced1),
spaced3 AS (SELECT id, regexp_replace(t, '(^|[ (\[{<])"([^ ])', '\1 `` \2', 'g') AS t FROM spaced2),
spaced4 AS (SELECT id, replace(t, '"', $q$ '' $q$) AS t FROM spaced3),
spaced5 AS (SELECT id, regexp_replace(t, '([:,])([^0-9]|$)', ' \1 \2', 'g') AS t FROM spaced4),
spaced6 AS (
    SELECT id, regexp_replace(t, '(\.\.\.|--|`+|[;@#$%&?!\[\](){}<>«»“”‘’„])', ' \1 ', 'g') AS t
    FROM spaced5),
spaced7 AS (
    SELECT id, regexp_replace(
        t, $q$([^' ])('[sSmMdD]|'ll|'LL|'re|'RE|'ve|'VE|n't|N'T|')( |$)$q$, '\1 \2 ', 'g') AS t
    FROM spaced6),
runs AS (
    SELECT id, unnest(l) AS run, generate_subscripts(l, 1) AS place
    FROM (SELECT id, regexp_extract_all(t, '[^ ]+') AS l FROM spaced7)),
cuts AS (
    SELECT *, CASE
        WHEN strlen(run) <> length(run) THEN NULL
        WHEN lower(run) IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna', 'mor''n') THEN 3
        WHEN lower(run) IN ('''tis', '''twas') THEN 2
        WHEN lower(run) = 'd''ye' THEN 1 END AS cut
    FROM runs),
tokens AS (
    SELECT id, 2 * place AS pos, coalesce(left(run, cut), run) AS token FROM cuts
    UNION ALL SELECT id, 2 * place + 1, substr(run, cut + 1) FROM cuts WHERE cut IS NOT NULL
)"""

_M1 = "[aeiouy][^aeiouy]"
_M2 = f"(?s){_M1}.*{_M1}"
_SHORT_STEM_PATTERN = "^([^aeiouy]+[aeiouy][^aeiouywxY]|[aeiouy][^aeiouy])$"

# Porter stemmer: reads words(word) and defines stems(word, stem). A consonant y is temporarily marked as Y.
STEMS = rf"""
porter0 AS MATERIALIZED (
    SELECT word, regexp_replace(lower(word), '(^|[aeiouy])y', '\1Y', 'g') AS w
    FROM (SELECT DISTINCT word FROM words)),
porter1a AS MATERIALIZED (
    SELECT word, CASE
        WHEN length(w) = 4 AND w LIKE '%ies' THEN left(w, -1)
        WHEN w LIKE '%sses' OR w LIKE '%ies' THEN left(w, -2)
        WHEN w LIKE '%s' AND w NOT LIKE '%ss' THEN left(w, -1)
        ELSE w END AS w
    FROM porter0),
porter1b AS MATERIALIZED (
    SELECT word, CASE
        WHEN w LIKE '%ied' THEN left(w, if(length(w) = 4, -1, -2))
        WHEN w LIKE '%eed' THEN if(regexp_matches(left(w, -3), '{_M1}'), left(w, -1), w)
        WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN lower(base[-1]) = lower(base[-2]) AND NOT regexp_matches(base, '[aeiouylsz]$')
            THEN left(base, -1)
        WHEN regexp_matches(base, '{_SHORT_STEM_PATTERN}') THEN base || 'e'
        ELSE base END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM porter1a)),
porter1c AS MATERIALIZED (
    SELECT word, if(length(w) > 2, regexp_replace(w, 'y$', 'i'), w) AS w FROM porter1b),
porter2a AS MATERIALIZED (
    SELECT word, if(w LIKE '%alli' AND regexp_matches(left(w, -4), '{_M1}'), left(w, -2), w) AS w
    FROM porter1c),
rules(step, suffix, result) AS (
    SELECT 2, unnest(
        ['ational', 'tional', 'enci', 'anci', 'izer', 'bli', 'alli', 'entli', 'eli', 'ousli',
         'ization', 'ation', 'ator', 'alism', 'iveness', 'fulness', 'ousness', 'aliti', 'iviti',
         'biliti', 'fulli', 'logi']), unnest(
        ['ate', 'tion', 'ence', 'ance', 'ize', 'ble', 'al', 'ent', 'e', 'ous',
         'ize', 'ate', 'ate', 'al', 'ive', 'ful', 'ous', 'al', 'ive',
         'ble', 'ful', 'log'])
    UNION ALL SELECT 3, unnest(['icate', 'ative', 'alize', 'iciti', 'ical', 'ful', 'ness']),
        unnest(['ic', '', 'al', 'ic', 'ic', '', ''])
    UNION ALL SELECT 4, unnest(
        ['al', 'ance', 'ence', 'er', 'ic', 'able', 'ible', 'ant', 'ement', 'ment', 'ent', 'ion',
         'ou', 'ism', 'ate', 'iti', 'ous', 'ive', 'ize']), ''),
porter2 AS MATERIALIZED (
    SELECT word, if(regexp_matches(left(w, if(suffix = 'logi', -3, -length(suffix))), '{_M1}'),
                    left(w, -length(suffix)) || result, w) AS w
    FROM porter2a LEFT JOIN rules ON step = 2 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(suffix) DESC) = 1),
porter3 AS MATERIALIZED (
    SELECT word, if(regexp_matches(left(w, -length(suffix)), '{_M1}'),
                    left(w, -length(suffix)) || result, w) AS w
    FROM porter2 LEFT JOIN rules ON step = 3 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(suffix) DESC) = 1),
porter4 AS MATERIALIZED (
    SELECT word, if(regexp_matches(left(w, -length(suffix)), '{_M2}')
                    AND (suffix <> 'ion' OR regexp_matches(w, '[st]ion$')),
                    left(w, -length(suffix)), w) AS w
    FROM porter3 LEFT JOIN rules ON step = 4 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(suffix) DESC) = 1),
porter5 AS MATERIALIZED (
    SELECT word, if(w LIKE '%e' AND regexp_matches(left(w, -1), '{_M1}')
                    AND NOT regexp_matches(left(w, -1), '{_SHORT_STEM_PATTERN}'), left(w, -1), w) AS w
    FROM porter4),
stems AS MATERIALIZED (
    SELECT word, CASE
        WHEN word IN ('sky', 'skies') THEN 'sky'
        WHEN word IN ('dying', 'lying', 'tying') THEN word[1] || 'ie'
        WHEN regexp_full_match(word, '(inning|outing|canning)s?') THEN rtrim(word, 's')
        WHEN word IN ('news', 'howe', 'proceed', 'exceed', 'succeed') OR length(word) <= 2 THEN word
        ELSE replace(if(w LIKE '%ll' AND regexp_matches(w, '{_M2}'), left(w, -1), w), 'Y', 'y')
        END AS stem
    FROM porter5
)"""

# Term normalization: reads texts(id, text) and defines terms(id, pos, term).
TERMS = f"""{TOKENS},
words AS (SELECT id, pos, trim(token, {PUNCTUATION}) AS word FROM tokens), {STEMS}, {EXCLUDED_WORDS},
terms AS (
    SELECT id, pos, stem AS term FROM words JOIN stems USING (word)
    WHERE stem NOT IN (SELECT word FROM excluded)
)"""

LINE_TERMS = (
    f"{DISTINCT_LINES}, texts AS (SELECT line_id AS id, text FROM lines), {TERMS}"
)

DOCUMENT_TERMS = f"{TOKEN_DOCUMENTS}, terms AS (SELECT doc_id AS id, unnest(terms) AS term FROM docs)"

# TF-IDF: reads terms(id, term), fits model(term, df, n_docs, idf) on the ids in training(id), and
# defines weights(id, term, tf, weight) for all ids.
WEIGHTS = """
counts AS (SELECT id, term, count(*) AS tf FROM terms GROUP BY ALL),
model AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM training) AS n_docs,
           log2((SELECT count(*) FROM training) / count(*)) AS idf
    FROM counts SEMI JOIN training USING (id) GROUP BY term),
weights AS (
    SELECT id, term, tf, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM counts JOIN model USING (term) WHERE df < n_docs
)"""

DOCUMENT_WEIGHTS = (
    f"{DOCUMENT_TERMS}, training AS (SELECT doc_id AS id FROM docs), {WEIGHTS}"
)

SEARCH_WEIGHTS = """
searches AS (
    SELECT search_id, term,
           tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY search_id)) AS search_weight
    FROM (SELECT search_id, term, count(*) AS tf
          FROM (SELECT search_id, unnest(tokens) AS term FROM saved_searches) GROUP BY ALL)
    JOIN model USING (term) WHERE df < n_docs
)"""

TERM_IDS = """
dictionary AS (
    SELECT term, row_number() OVER (ORDER BY min(id), term) - 1 AS term_id,
           count(DISTINCT id) AS df, count(*) AS cf
    FROM terms GROUP BY term
)"""
