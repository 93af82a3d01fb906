SELECT pl_from, pl_namespace, pl_title, pl_from_namespace, CAST(count(*) AS BIGINT) AS copies
FROM pagelinks
GROUP BY pl_from, pl_namespace, pl_title, pl_from_namespace
HAVING count(*) >= 2
