"""Brute-force DuckDB reference queries for the results and columns that have exact definitions."""

# Connected components: the smallest id reachable from each id in the symmetric `links` (id, other).
_REACHABILITY_CTE = """
reach(id, root) AS (
    SELECT id, id FROM links
    UNION
    SELECT links.other, reach.root FROM reach JOIN links USING (id) WHERE reach.root < links.other
),
components AS (SELECT id, min(root) AS root FROM reach GROUP BY id)"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
),{_REACHABILITY_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE id = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

TEXT_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
        FOR i IN generate_series(1, greatest(len(w) - 4, 1))
    ]) AS shingle
    FROM worded WHERE len(w) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),{_REACHABILITY_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       coalesce(root, doc_id) AS component_id
FROM documents d LEFT JOIN components ON id = doc_id
"""

BASE_LICENSE_PLACES = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
),
places AS (
    SELECT doc_id, unnest(range(len(w))) AS start, unnest([
        CASE WHEN w[i : i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
             WHEN w[i : i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
             WHEN w[i : i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
        FOR i IN generate_series(1, len(w))
    ]) AS label
    FROM worded WHERE list_has_any(w, ['license', 'nc'])
)
SELECT doc_id, len(w) AS n_words, count(label) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, len(w)
"""

BASE_RULE_COUNTS = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
           [l FOR l IN string_split(t, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
runs AS (
    SELECT doc_id, unnest(generate_series(1, len(w) - 4)) AS start, unnest([
        concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
        FOR i IN generate_series(1, len(w) - 4)
    ]) AS run
    FROM parts
),
repeats AS (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + k) AS n FROM repeats, range(5) AS r(k) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

DOCUMENT_SIZES = "SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents"
