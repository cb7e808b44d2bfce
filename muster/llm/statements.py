"""Reference implementations of the exact corpus jobs in plain DuckDB SQL, without indexing or pruning.

The tests compare each job with its reference query. The queries are meant for small tables only.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_NON_WHITESPACE_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"


def _passages_sql(width: int) -> str:
    """Build a query for each ``word`` in ``docs``, its position and the n-gram of up to ``width`` words it starts."""
    words_sql = "SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs"
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER (PARTITION BY row_no ORDER BY place)"
        for offset in range(width)
    )
    return f"SELECT *, concat_ws(' ', {lead_exprs}) AS passage FROM ({words_sql})"


BENCHMARK_OVERLAP_SQL = f"""
WITH
docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, width, array_to_string(words[start : start + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0)),
passages AS MATERIALIZED ({_passages_sql(10)}),
hit_words AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS word_no
    FROM passages JOIN windows ON word = split_part(phrase, ' ', 1) AND starts_with(passage || ' ', phrase || ' ')),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hit_words GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE
docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_NON_WHITESPACE_WORDS} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, passage FROM ({_passages_sql(4)}) WHERE place = 0 OR place + 4 <= n_words),
members AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM members a JOIN members b USING (passage)
    GROUP BY a.row_no, b.row_no, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (SELECT row_no, doc_id FROM docs UNION SELECT other, doc_id FROM reached JOIN links USING (row_no))
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.row_no = docs.row_no) AS n_shingles,
    (SELECT min(reached.doc_id) FROM reached WHERE reached.row_no = docs.row_no) AS component_id
FROM docs"""
