WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), uses AS (
    SELECT row_no, lang, source,
        unnest(regexp_extract_all(@lower(text), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 3
), counts AS (
    SELECT lang, source, term, count(row_no)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN vocabulary USING (lang)
        LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
        1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 1)
            // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang, source)) AS q
    FROM counts
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), findings AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item, coalesce(value, 0) AS value
    FROM sources one JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
        FROM shares a JOIN shares b USING (lang, term)
        GROUP BY ALL
    ) sums ON (sums.lang, sums.source, sums.item) = (one.lang, one.source, other.source)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 200
