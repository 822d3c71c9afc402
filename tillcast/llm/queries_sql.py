"""DuckDB SQL equivalents of reports in :mod:`tillcast.llm.queries`."""

EXACT_COPIES = r"""
    WITH plain AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
    )
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
    FROM plain WINDOW equal AS (PARTITION BY text)
"""

NEAR_COPIES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    sets AS (
        SELECT doc_id, list_distinct(list_transform(
            range(if(len(words) = 0, 0, greatest(len(words) - 4, 1))),
            lambda start: array_to_string(words[start + 1:start + 5], ' ')
        )) AS shingles
        FROM worded
    ),
    held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, len(shingles) AS n_shingles,
        (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
    FROM sets
"""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS html FROM pages),
    firsts AS (
        SELECT *, nullif(if(strlen(html) >= 100, min(page_id) OVER (PARTITION BY html), page_id), page_id) AS refers_to
        FROM payloads
    )
    SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
    FROM firsts
"""
