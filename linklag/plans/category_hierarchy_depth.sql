WITH RECURSIVE filed AS (
    SELECT DISTINCT c.cat_id AS child, p.cat_id AS parent
    FROM subcatlinks JOIN category c ON c.cat_id = sl_from JOIN category p ON p.cat_title = sl_to
    WHERE c.cat_id <> p.cat_id
), walk AS (
    SELECT cat_id, 0 AS depth FROM category WHERE cat_id NOT IN (SELECT child FROM filed)
    UNION
    SELECT child, depth + 1 FROM walk JOIN filed ON parent = cat_id
    WHERE depth < (SELECT count(*) FROM category)
)
SELECT cat_id, cat_title, min(depth)::BIGINT AS depth
FROM category LEFT JOIN walk USING (cat_id)
GROUP BY ALL
