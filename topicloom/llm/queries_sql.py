"""DuckDB reference queries for the results expressible in SQL, using brute-force joins over all candidates."""


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


# Connected components. Requires ``nodes(id)`` and ``links(a, b)``, with each edge listed in both directions.
_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT reached.id, b FROM reached JOIN links ON other = a
),
classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reached GROUP BY id
)"""

EMBEDDING_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x != 0)) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id != y.id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.9 END
),{_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

DOCUMENT_COMPONENTS_SQL = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, regexp_extract_all({_ascii_lower_sql("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM nodes WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM shingles),
links AS (
    SELECT x.id AS a, y.id AS b FROM sized x JOIN sized y USING (shingle) WHERE x.id != y.id
    GROUP BY x.id, y.id, x.n, y.n HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))
),{_COMPONENTS_SQL}
SELECT id AS doc_id, count(shingle) AS n_shingles, component_id, n_links
FROM classes LEFT JOIN shingles USING (id) GROUP BY ALL
"""

_WORDS_SQL = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
places AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places
),
phrases AS (SELECT doc_id, place, size, words[1:size] AS phrase FROM ahead, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
