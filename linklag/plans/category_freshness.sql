WITH top AS (
    SELECT cat_id, cat_title, cat_pages FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10
),
dated AS (
    SELECT page_id, page_title, page_namespace,
           CASE WHEN regexp_full_match(substr(page_touched, 1, 8), '[0-9]{8}')
                THEN try_strptime(substr(page_touched, 1, 8), '%Y%m%d')::DATE END AS d
    FROM page
),
membership AS (
    SELECT DISTINCT cl.cl_from AS page_id, t.cat_id, t.cat_title, t.cat_pages
    FROM categorylinks cl JOIN top t ON cl.cl_to = t.cat_title
),
members AS (
    SELECT DISTINCT p.page_id, p.page_title, p.page_namespace, p.d
    FROM dated p JOIN membership m ON m.page_id = p.page_id
),
links AS (SELECT 1)
SELECT m.cat_id AS category_id, CAST(count(*) AS BIGINT) AS members, CAST(count(p.d) AS BIGINT) AS dated,
       min(p.d) AS oldest, max(p.d) AS newest
FROM membership m JOIN dated p ON p.page_id = m.page_id
GROUP BY m.cat_id
