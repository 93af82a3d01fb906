SELECT c.cl_to, CAST(count(DISTINCT c.cl_from) AS BIGINT) AS members
FROM categorylinks c
WHERE NOT EXISTS (SELECT 1 FROM category k WHERE k.cat_title = c.cl_to)
GROUP BY c.cl_to
