SELECT cl_from, cl_to, CAST(count(*) AS BIGINT) AS copies
FROM categorylinks
GROUP BY cl_from, cl_to
HAVING count(*) >= 2
