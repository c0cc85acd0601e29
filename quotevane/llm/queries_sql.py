"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

CHAT_PERSPECTIVES = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER dialogue - 1 AS place,
        place // 512 + (sum(strlen(text)) OVER dialogue - strlen(text)) // 1048576 AS chunk
    FROM turns WINDOW dialogue AS (
        PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, text ROWS UNBOUNDED PRECEDING)
), views AS (
    SELECT DISTINCT conv_id, speaker AS perspective FROM turns WHERE speaker <> 'system'
), messages AS (
    SELECT views.*, place, chunk, speaker = perspective AS own, text || '<|im_end|>' AS body,
        '<|im_start|>' || CASE WHEN own THEN 'assistant' WHEN speaker = 'system' THEN 'system'
            ELSE 'user name=' || speaker END || chr(10) || body || chr(10) AS message
    FROM views JOIN placed USING (conv_id)
), spanned AS (
    SELECT *, dense_rank() OVER (PARTITION BY conv_id, perspective ORDER BY chunk) - 1 AS part,
        sum(length(message)) OVER (PARTITION BY conv_id, perspective ORDER BY place) AS so_far,
        (sum(length(message)) OVER (PARTITION BY conv_id, perspective, chunk ORDER BY place)
            - 1)::BIGINT AS body_end
    FROM messages
)
SELECT conv_id, part, perspective, string_agg(message, '' ORDER BY place) AS text,
    list(own ORDER BY place) AS turn_mask,
    coalesce(list({'start': body_end - length(body), 'end': body_end} ORDER BY place)
        FILTER (own), []) AS loss_spans,
    min(so_far - length(message))::BIGINT AS start
FROM spanned GROUP BY conv_id, part, perspective
"""

PAGE_INVENTORY = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages WHERE page_id IS NOT NULL
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_dot_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WHERE doc_id IS NOT NULL WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
