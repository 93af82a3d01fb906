SELECT DISTINCT l.pl_from, l.pl_namespace, l.pl_title
FROM pagelinks l
WHERE NOT EXISTS (
    SELECT 1 FROM page p WHERE p.page_namespace = l.pl_namespace AND p.page_title = l.pl_title
)
