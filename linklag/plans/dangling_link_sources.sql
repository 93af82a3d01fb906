SELECT l.pl_from, CAST(count(DISTINCT (l.pl_namespace, l.pl_title)) AS BIGINT) AS links
FROM pagelinks l
WHERE NOT EXISTS (SELECT 1 FROM page p WHERE p.page_id = l.pl_from)
GROUP BY l.pl_from
