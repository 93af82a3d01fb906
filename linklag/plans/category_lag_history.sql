WITH top AS (
    SELECT cat_id, cat_title FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10
), filed AS (
    SELECT DISTINCT cl_from AS page_id, cat_id FROM categorylinks JOIN top ON cl_to = cat_title
), dated AS (
    SELECT rev_page AS page_id, try_strptime(left(rev_timestamp, 8), '%Y%m%d')::DATE AS day FROM revision
), months AS (
    SELECT DISTINCT last_day(day) AS month_end FROM dated WHERE day IS NOT NULL
), member AS (
    SELECT month_end, page_id, page_title, max(day) AS day
    FROM months JOIN dated ON day <= month_end JOIN page USING (page_id)
    WHERE page_id IN (SELECT page_id FROM filed)
    GROUP BY ALL
), gap AS (
    SELECT s.month_end, s.page_id, max(t.day - s.day) AS days
    FROM member s JOIN pagelinks ON pl_from = s.page_id
    JOIN member t ON t.page_title = pl_title AND t.month_end = s.month_end AND t.day > s.day
    GROUP BY ALL
)
SELECT strftime(month_end, '%Y-%m') AS month, cat_id AS category_id, count(*) AS members,
       count(days) AS outdated, avg(days) AS avg_days, max(days) AS max_days
FROM member JOIN filed USING (page_id) LEFT JOIN gap USING (month_end, page_id)
GROUP BY ALL
