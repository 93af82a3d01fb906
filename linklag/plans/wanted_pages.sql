SELECT l.pl_namespace, l.pl_title, CAST(count(DISTINCT l.pl_from) AS BIGINT) AS linking_pages
FROM pagelinks l
WHERE NOT EXISTS (
    SELECT 1 FROM page p WHERE p.page_namespace = l.pl_namespace AND p.page_title = l.pl_title
)
GROUP BY l.pl_namespace, l.pl_title
