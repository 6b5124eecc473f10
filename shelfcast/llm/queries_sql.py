"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATES = r"""
    SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = first(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
    FROM (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
                 regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
          FROM documents)
    WINDOW copies AS (PARTITION BY content ORDER BY n_chars DESC, doc_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

NEAR_DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, {_WORDS} AS words
        FROM (SELECT doc_id, {_LOWER_CASE} AS text FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
        FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place FROM texts)
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY row_number() OVER five <= greatest(n_words - 4, 1)),
    sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id AS doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM texts
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(origin) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sets) USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
    WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS content
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM texts)
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    judged AS (
        SELECT *, content IS NOT NULL
                  AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
        FROM windows),
    marked AS (
        SELECT *, bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM (SELECT doc_id FROM texts) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
