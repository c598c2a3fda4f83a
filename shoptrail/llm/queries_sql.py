"""DuckDB SQL versions of the corpus reports that can be expressed in SQL."""

LINE_DEDUP_DIGESTS = r"""WITH
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""

LANGUAGE_MODEL_SCORES = r"""WITH
texts AS (
    SELECT doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^\pZ\x09-\x0D\x1C-\x1F\x85]+') AS w
    FROM documents),
ngrams AS (
    SELECT doc_id, place, word, lag(word) OVER text AS before, lag(word, 2) OVER text AS first
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
counts AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS one,
           count(*) OVER (PARTITION BY word, before)
               - count(*) OVER (PARTITION BY word, before, doc_id) AS two,
           count(*) OVER (PARTITION BY word, before, first)
               - count(*) OVER (PARTITION BY word, before, first, doc_id) AS three
    FROM ngrams),
scores AS (
    SELECT doc_id, one = 0 AS is_unknown,
           CASE WHEN place > 2 AND three > 0 THEN 3 WHEN place > 1 AND two > 0 THEN 2
                ELSE sign(one) END AS known,
           least(place, 3) - known AS backoffs,
           CASE known WHEN 3 THEN three / lag(two) OVER text WHEN 2 THEN two / lag(one) OVER text
                      ELSE greatest(one, 1) / total END AS share
    FROM counts WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(share) AS n_words, count(*) FILTER (is_unknown) AS n_unknown,
       count(*) FILTER (backoffs > 0) AS n_backed_off,
       coalesce(sum(log10(share * 0.4 ^ backoffs)), 0) AS log10_score,
       10 ^ (-log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id"""

# Builds a prefix trie from ``paths``, a table of conv_id and its (possibly empty) list of turns.
TRIE_OF_PATHS = """
prefixes AS (
    SELECT conv_id, depth, turns[:depth] AS prefix, depth = len(turns) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM paths)),
nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), ''))
               AS ends_sha256
    FROM prefixes GROUP BY prefix, depth),
lineage AS (
    SELECT *, prefix[:above] AS ancestor
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM nodes)),
subtrees AS (
    SELECT ancestor AS prefix, count(*) FILTER (above = depth - 1) AS n_children,
           count(*) FILTER (below = 1) AS n_leaves,
           coalesce(sum((n_convs - 1) * length(prefix[-1].text)), 0)::BIGINT AS saved_tokens
    FROM lineage
    JOIN (SELECT ancestor AS prefix, count(*) AS below FROM lineage GROUP BY 1) USING (prefix)
    GROUP BY ancestor)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children,
       n_leaves, saved_tokens, node.ends_sha256
FROM nodes node JOIN subtrees USING (prefix)
LEFT JOIN nodes parent
    ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:node.depth - 1]"""

ORDERED_TURNS = """
    SELECT conv_id,
           list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role, text) AS turns
    FROM (SELECT * REPLACE (coalesce(role, '') AS role, coalesce(text, '') AS text)
          FROM conversations WHERE conv_id IS NOT NULL)
    GROUP BY conv_id"""

CONVERSATION_PREFIXES = f"WITH paths AS ({ORDERED_TURNS}), {TRIE_OF_PATHS}"
