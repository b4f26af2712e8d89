WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(@lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), items AS (
    SELECT item_id::VARCHAR AS item_id, words, least(len(words), 10) AS size
    FROM (
        SELECT item_id, regexp_extract_all(@lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM benchmark
    )
    WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[place:place + size - 1], ' ')
        FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
), doc_words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), doc_windows AS (
    SELECT row_no, place, size, array_to_string(ahead[:size], ' ') AS phrase
    FROM (
        SELECT row_no, place, list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM doc_words
    ) JOIN (SELECT DISTINCT size FROM items) ON len(ahead) >= size
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit,
        list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT row_no, item_id, unnest(range(place, place + size)) AS hit
        FROM doc_windows JOIN item_windows USING (phrase)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
