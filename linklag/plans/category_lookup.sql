SELECT * FROM (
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
),
cp AS (
    SELECT m.cat_id, m.cat_title, m.cat_pages, g.page_id, g.page_title, g.gap
    FROM membership m JOIN gaps g ON g.page_id = m.page_id
),
winners AS (
    SELECT a.* FROM cp a
    WHERE NOT EXISTS (
        SELECT 1 FROM cp b
        WHERE b.cat_id = a.cat_id
          AND (b.gap > a.gap OR (b.gap = a.gap AND b.page_id > a.page_id))
    )
)
SELECT cat_id AS category_id, cat_title AS category_title, cat_pages AS category_num_pages,
       CAST(row_number() OVER (ORDER BY cat_pages DESC, cat_id) AS BIGINT) AS category_rank,
       page_id AS most_outdated_page_id, page_title AS most_outdated_page_title,
       CAST(gap AS BIGINT) AS days_outdated
FROM winners
) r
WHERE category_rank = 3
