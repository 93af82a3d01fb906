WITH RECURSIVE named AS (
    SELECT page_namespace, page_title, min(page_id) AS page_id FROM page GROUP BY ALL
), direct AS (
    SELECT rd_from, page_id, rd_namespace, rd_title
    FROM redirect LEFT JOIN named ON page_namespace = rd_namespace AND page_title = rd_title
), walk AS (
    SELECT *, 1 AS hops, [rd_from] AS seen FROM direct
    UNION ALL
    SELECT w.rd_from, d.page_id, d.rd_namespace, d.rd_title, hops + 1, list_append(seen, d.rd_from)
    FROM walk w JOIN direct d ON d.rd_from = w.page_id
    WHERE NOT list_contains(seen, d.rd_from)
), ended AS (
    SELECT * FROM walk WHERE page_id IS NULL OR page_id NOT IN (SELECT rd_from FROM redirect)
)
SELECT r.rd_from, e.page_id AS target_page_id, e.rd_namespace AS target_namespace,
       e.rd_title AS target_title, e.hops::BIGINT AS hops
FROM redirect r LEFT JOIN ended e ON e.rd_from = r.rd_from
