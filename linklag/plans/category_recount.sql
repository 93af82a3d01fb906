SELECT cl_to,
       CAST(count(DISTINCT CASE WHEN cl_type = 'page' THEN cl_from END) AS BIGINT) AS pages,
       CAST(count(DISTINCT CASE WHEN cl_type = 'subcat' THEN cl_from END) AS BIGINT) AS subcats,
       CAST(count(DISTINCT CASE WHEN cl_type = 'file' THEN cl_from END) AS BIGINT) AS files
FROM categorylinks
GROUP BY cl_to
