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
links AS (SELECT DISTINCT pl_from, pl_title FROM pagelinks)
SELECT s.page_id AS source_page_id, s.page_title AS source_page_title, s.d AS source_last_modified,
       t.page_id AS target_page_id, t.page_title AS target_page_title, t.d AS target_last_modified,
       CAST(date_diff('day', s.d, t.d) AS BIGINT) AS days_outdated
FROM links l
JOIN members s ON s.page_id = l.pl_from
JOIN members t ON t.page_title = l.pl_title
WHERE t.d > s.d
