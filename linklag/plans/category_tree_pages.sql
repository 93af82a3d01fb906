WITH RECURSIVE filed AS (
    SELECT DISTINCT c.cat_id AS child, p.cat_id AS parent
    FROM subcatlinks JOIN category c ON c.cat_id = sl_from JOIN category p ON p.cat_title = sl_to
), tree AS (
    SELECT cat_id AS top, cat_id FROM category
    UNION
    SELECT top, child FROM tree JOIN filed ON parent = cat_id
), member AS (
    SELECT DISTINCT cat_id, cl_from FROM categorylinks JOIN category ON cat_title = cl_to WHERE cl_type = 'page'
)
SELECT c.cat_id, c.cat_title,
       count(DISTINCT cl_from) FILTER (t.cat_id = top) AS own_pages,
       count(DISTINCT t.cat_id) FILTER (t.cat_id <> top) AS subcategories,
       count(DISTINCT cl_from) AS tree_pages
FROM category c JOIN tree t ON t.top = c.cat_id LEFT JOIN member m ON m.cat_id = t.cat_id
GROUP BY ALL
