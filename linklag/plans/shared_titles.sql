SELECT page_title, list_sort(list(DISTINCT page_namespace)) AS namespaces, CAST(count(*) AS BIGINT) AS pages
FROM page
GROUP BY page_title
HAVING count(DISTINCT page_namespace) >= 2
