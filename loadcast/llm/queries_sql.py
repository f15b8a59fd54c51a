"""DuckDB reference SQL for some of the corpus queries, used in tests. Only suitable for small tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE words AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) s
        FROM words WHERE len(w) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.s = b.s AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.reached = links.doc_id)
    SELECT doc_id,
        (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
        min(reached) AS component_id,
        (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
    FROM reach GROUP BY doc_id"""

REPEATED_PASSAGES = f"""
    WITH words AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS w FROM documents),
    places AS (
        SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS i,
            unnest([array_to_string(w[i:i + 49], ' ') FOR i IN range(1, len(w) - 48)]) AS passage
        FROM words),
    starts AS (
        SELECT doc_id, word, i, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
        FROM places),
    covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS gone FROM starts)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT gone), '')) AS kept_sha256
    FROM words LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
