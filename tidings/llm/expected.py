"""DuckDB reference queries over ``documents`` and ``embeddings``: expected results for jobs expressible in SQL."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

LINE_DEDUP_DIGESTS_SQL = rf"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
    lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
        FROM lines
    ),
    judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped FROM keyed)
    SELECT
        doc_id,
        count(*) AS n_lines,
        count(*) FILTER (is_dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_dropped), '')) AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM words
        WINDOW text AS (PARTITION BY doc_id ORDER BY i)
        QUALIFY i <= greatest(n - 2, 1)
    ),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT source, target
        FROM common JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
        WHERE 100 * shared >= 90 * (a.size + b.size - shared)
    ),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT target, origin FROM reached JOIN links ON source = doc_id WHERE origin < target
    )
    SELECT doc_id, size AS n_shingles, min(origin) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

BEST_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
        FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id
        WHERE asked.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""
