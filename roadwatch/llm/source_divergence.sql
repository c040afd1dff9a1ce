-- How far each source's vocabulary lies from the other sources of its language, and its most typical terms.
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), found AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM found GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), langs AS (
    SELECT lang, count(*) AS v, sum(lang_n) AS total FROM kept GROUP BY lang
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counted AS (
    SELECT s.lang, s.source, k.term, k.lang_n, coalesce(c.n, 0) AS n
    FROM sources s JOIN kept k USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM found GROUP BY ALL) c USING (lang, source, term)
), shares AS (
    SELECT c.lang, c.source, c.term, c.n,
        1 + 1000000000 * (c.n + 2)::HUGEINT // (sum(c.n) OVER (PARTITION BY c.lang, c.source) + 2 * l.v) AS p,
        1 + 1000000000 * (c.lang_n + 2)::HUGEINT // (l.total + 2 * l.v) AS q
    FROM counted c JOIN langs l USING (lang)
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
    ) d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM parts
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
