"""DuckDB reference queries for the plans in :mod:`topicloom.plans.files`."""

from topicloom.plans.inputs_sql import CURRENT_FILES

STORED_STATE = f"""
WITH {CURRENT_FILES}
SELECT bucket_name, object_name, upload_id, uploaded_at,
       octet_length(payload) AS n_bytes, sha256(payload) AS digest
FROM files
"""

PREFIX_LISTING = f"""
WITH {CURRENT_FILES}
SELECT bucket_name, object_name,
       row_number() OVER (PARTITION BY bucket_name ORDER BY object_name) - 1 AS pos,
       octet_length(payload) AS n_bytes
FROM files WHERE starts_with(object_name, 'input/data.txt')
"""

FIRST_MATCHES = f"""
WITH {CURRENT_FILES},
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY bucket_name) AS n_matches
    FROM files WHERE starts_with(object_name, 'input/data.txt')
    QUALIFY row_number() OVER (PARTITION BY bucket_name ORDER BY object_name) = 1)
SELECT bucket_name, coalesce(n_matches, 0) AS n_matches, object_name, upload_id,
       octet_length(payload) AS n_bytes
FROM (SELECT DISTINCT bucket_name FROM files) LEFT JOIN firsts USING (bucket_name)
"""

FILE_LINES = f"""
WITH {CURRENT_FILES},
split AS (SELECT *, string_split(try(decode(payload)), chr(10)) AS lines FROM files)
SELECT bucket_name, object_name, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS text
FROM split
"""

WRITTEN_LINES = """
WITH split AS (
    SELECT source_id, string_split(string_agg(text, chr(10) ORDER BY line_id), chr(10)) AS lines
    FROM corpus_lines WHERE text IS NOT NULL GROUP BY source_id)
SELECT source_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS text FROM split
"""

FILE_CHECKS = rf"""
WITH {CURRENT_FILES},
spelled AS (SELECT *, regexp_replace(hex(payload), '(..)', '\1 ', 'g') AS bytes FROM files)
SELECT bucket_name, object_name, octet_length(payload) AS n_bytes,
       try(decode(payload)) IS NOT NULL AS is_utf8,
       len(string_split(bytes, '0A ')) AS n_lines,
       len(list_filter(string_split(bytes, '0A '), lambda line: line = '')) AS n_empty,
       (n_lines + 4) // 5 AS n_chunks,
       len(string_split(bytes, '0D 0A ')) - 1 AS n_crlf,
       starts_with(bytes, 'EF BB BF') AS has_bom
FROM spelled
"""
