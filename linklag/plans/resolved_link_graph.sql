WITH RECURSIVE named AS (
    SELECT page_namespace, page_title, min(page_id) AS page_id FROM page GROUP BY ALL
), direct AS (
    SELECT rd_from, page_id FROM redirect LEFT JOIN named ON page_namespace = rd_namespace AND page_title = rd_title
), links AS (
    SELECT DISTINCT pl_from, pl_namespace, pl_title, replace(pl_title, ' ', '_') AS spaced
    FROM pagelinks WHERE pl_from IN (SELECT page_id FROM page)
), found AS (
    SELECT pl_from, pl_namespace, pl_title, coalesce(a.page_id, b.page_id) AS page_id
    FROM links
    LEFT JOIN named a ON a.page_namespace = pl_namespace AND a.page_title = pl_title
    LEFT JOIN named b ON b.page_namespace = pl_namespace AND b.page_title =
        CASE WHEN length(upper(spaced[1])) = 1 THEN upper(spaced[1]) || spaced[2:] ELSE spaced END
), walk AS (
    SELECT page_id AS start, page_id, [page_id] AS seen FROM (SELECT DISTINCT page_id FROM found WHERE page_id IS NOT NULL)
    UNION ALL
    SELECT start, d.page_id, list_append(seen, d.page_id)
    FROM walk w JOIN direct d ON d.rd_from = w.page_id
    WHERE d.page_id IS NOT NULL AND NOT list_contains(seen, d.page_id)
)
SELECT pl_from AS source_page_id, w.page_id AS target_page_id, count(*) AS links
FROM found f JOIN walk w ON w.start = f.page_id
WHERE w.page_id NOT IN (SELECT rd_from FROM redirect)
GROUP BY ALL
