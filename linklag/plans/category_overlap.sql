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
links AS (SELECT 1),
existing AS (SELECT m.page_id, m.cat_id FROM membership m JOIN page p ON p.page_id = m.page_id)
SELECT a.cat_id AS category_id_a, b.cat_id AS category_id_b, CAST(count(DISTINCT a.page_id) AS BIGINT) AS shared_pages
FROM existing a JOIN existing b ON a.page_id = b.page_id AND a.cat_id < b.cat_id
GROUP BY a.cat_id, b.cat_id
