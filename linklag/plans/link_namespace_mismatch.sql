SELECT l.pl_from, l.pl_from_namespace, p.page_namespace,
       CAST(count(DISTINCT (l.pl_namespace, l.pl_title)) AS BIGINT) AS links
FROM pagelinks l JOIN page p ON p.page_id = l.pl_from
WHERE p.page_namespace <> l.pl_from_namespace
GROUP BY l.pl_from, l.pl_from_namespace, p.page_namespace
