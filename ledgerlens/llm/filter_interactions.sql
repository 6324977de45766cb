WITH worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM worded
), alike AS (
    SELECT *, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::int AS step,
        filter_order[step] AS own, left(filter_order, step - 1) AS earlier
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, contains(failed, own) AS fails, translate(failed, earlier, '') != failed AS is_gone FROM alike, steps
), counted AS (
    SELECT part, filter_order, step, own,
        sum(if(NOT is_gone AND NOT fails, n, 0))::bigint AS kept,
        sum(if(NOT is_gone AND fails, n, 0))::bigint AS removed,
        sum(if(is_gone AND fails, n, 0))::bigint AS redundant,
        sum(if(failed = own, n, 0))::bigint AS unique_fails,
        sum(if(NOT is_gone AND fails AND is_good, n, 0))::bigint AS good_lost,
        sum(if(NOT is_gone AND fails AND is_toxic, n, 0))::bigint AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::bigint AS shapley FROM counted
