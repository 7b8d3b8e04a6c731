"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

_WORDS = r"""
regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

# Connected components: label each row of nodes(id) with the lowest id reachable via the symmetric edges links(a, b).
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

_ALL_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE worded AS (SELECT doc_id AS id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT id, unnest(list_distinct(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda n: concat_ws(' ', words[n], words[n + 1], words[n + 2])
    ))) AS shingle
    FROM worded WHERE len(words) > 0
),
nodes AS (SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
common AS (SELECT l.id AS a, r.id AS b, count(*) AS n FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN nodes l ON l.id = a JOIN nodes r ON r.id = b
    WHERE 100 * n >= 85 * (l.size + r.size - n)
),{_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_ALL_FINITE} AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT l.vec_id AS a, r.vec_id AS b FROM usable l JOIN usable r USING (label)
    WHERE l.vec_id != r.vec_id
        AND CASE WHEN len(l.vector) = len(r.vector) THEN list_cosine_similarity(l.vector, r.vector) >= 0.93 END
),{_COMPONENTS}
SELECT id AS vec_id, count(b) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON id = a GROUP BY id, component_id
"""

NEAREST_EMBEDDINGS = f"""
WITH whole AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings WHERE {_ALL_FINITE}
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda x: x[1] * x[2])), 0)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
