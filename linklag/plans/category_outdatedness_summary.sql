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
links AS (SELECT DISTINCT pl_from, pl_title FROM pagelinks),
gaps AS (
    SELECT s.page_id, s.page_title, max(date_diff('day', s.d, t.d)) AS gap
    FROM links l
    JOIN members s ON s.page_id = l.pl_from
    JOIN members t ON t.page_title = l.pl_title
    WHERE t.d > s.d
    GROUP BY s.page_id, s.page_title
)

SELECT t.cat_id AS category_id,
       CAST(count(mb.page_id) AS BIGINT) AS members,
       CAST(count(g.gap) AS BIGINT) AS outdated,
       CAST(avg(g.gap) AS DOUBLE) AS avg_days,
       CAST(max(g.gap) AS BIGINT) AS max_days
FROM top t
LEFT JOIN (SELECT m.cat_id, m.page_id FROM membership m JOIN page p ON p.page_id = m.page_id) mb ON mb.cat_id = t.cat_id
LEFT JOIN gaps g ON g.page_id = mb.page_id
GROUP BY t.cat_id
