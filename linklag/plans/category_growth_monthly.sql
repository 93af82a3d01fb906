WITH top AS (
    SELECT cat_id, cat_title, cat_pages FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10
)
SELECT t.cat_id AS category_id, strftime(timezone('UTC', c.cl_timestamp), '%Y-%m') AS month,
       CAST(count(DISTINCT c.cl_from) AS BIGINT) AS added
FROM categorylinks c JOIN top t ON c.cl_to = t.cat_title
WHERE c.cl_timestamp IS NOT NULL
GROUP BY 1, 2
