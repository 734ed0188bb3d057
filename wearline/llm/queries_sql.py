"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

UNIGRAM_SCORES = r"""
WITH RECURSIVE
checksums(doc_id, digits, bits, crc) AS (
    SELECT doc_id, doc_id::VARCHAR, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, digits, bits + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii(digits[bits // 8 + 1]) >> (bits % 8)) & 1))
    FROM checksums WHERE bits < 8 * length(digits)
),
folds AS (SELECT doc_id, xor(max_by(crc, bits), 4294967295) % 7 = 2 AS held_out FROM checksums GROUP BY doc_id),
lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM lowered JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

VERBATIM_LEAKS = """
SELECT doc_id, count(item.text) > 0 AS contaminated, count(DISTINCT item.text) AS n_items
FROM documents LEFT JOIN benchmark AS item ON contains(documents.text, item.text)
GROUP BY doc_id
"""

FILTER_ORDER_EFFECTS = r"""
WITH RECURSIVE
filters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || name FROM orders, filters WHERE NOT contains(filter_order, name)
),
steps AS (SELECT filter_order, unnest(range(1, 6))::INTEGER AS step FROM orders WHERE length(filter_order) = 5),
texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
    ) AS failed
    FROM split
),
tallies AS (
    SELECT part, failed, count(*) AS n,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM judged GROUP BY part, failed
),
outcomes AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM tallies, steps
),
counts AS (
    SELECT part, filter_order, step,
           sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
           sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT gone, good, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT gone, toxic, 0))::BIGINT AS toxic_lost
    FROM outcomes GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""

_ASSIGNMENT_STEP_SQL = """
assigned_{0} AS MATERIALIZED (
    SELECT place, part, arg_min(entry, (distance, entry)) AS entry, min(distance) AS distance
    FROM (
        SELECT place, part, entry, sum((x - centre) * (x - centre)) AS distance
        FROM components JOIN codebooks_{0} USING (part, position) GROUP BY place, part, entry
    )
    GROUP BY place, part
)"""
_UPDATE_STEP_SQL = """,
codebooks_{1} AS MATERIALIZED (
    SELECT part, entry, position, coalesce(mean, centre) AS centre
    FROM codebooks_{0} LEFT JOIN (
        SELECT part, entry, position, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN assigned_{0} USING (place, part) GROUP BY part, entry, position
    ) USING (part, entry, position)
),"""

EMBEDDING_CODES = f"""
WITH
kept AS MATERIALIZED (
    SELECT vec_id, embedding, label, row_number() OVER (ORDER BY vec_id, embedding) - 1 AS place FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
components AS MATERIALIZED (
    SELECT place, position // (len(embedding) // 8) AS part, position,
           floor(4096 * embedding[position + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT place, embedding, unnest(range(len(embedding))) AS position FROM kept)
),
codebooks_0 AS (SELECT part, place AS entry, position, x AS centre FROM components WHERE place < 16),
{"".join((_ASSIGNMENT_STEP_SQL + _UPDATE_STEP_SQL).format(iteration, iteration + 1) for iteration in range(6))}
{_ASSIGNMENT_STEP_SQL.format(6)},
codes AS (
    SELECT place, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned_6 GROUP BY place
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, position)) FROM codebooks_6) AS codebooks_sha256
FROM kept JOIN codes USING (place)
"""
