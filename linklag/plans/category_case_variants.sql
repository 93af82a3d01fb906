WITH missing AS (
    SELECT c.cl_to, count(DISTINCT c.cl_from) AS members
    FROM categorylinks c
    WHERE NOT EXISTS (SELECT 1 FROM category k WHERE k.cat_title = c.cl_to)
    GROUP BY c.cl_to
)
SELECT m.cl_to, k.cat_id, k.cat_title, CAST(m.members AS BIGINT) AS members
FROM missing m JOIN category k ON lower(k.cat_title) = lower(m.cl_to)
