"""DuckDB reference queries that independently compute the parts of the operators' results expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

EXACT_DUPLICATE_GROUPS = r"""
WITH bare AS (
    SELECT doc_id, coalesce(length(text), 0) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(bare) AS text_sha256
FROM bare
WINDOW ranked AS (PARTITION BY bare ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

ADD_ONE_UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY 1)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY 1
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents
"""
