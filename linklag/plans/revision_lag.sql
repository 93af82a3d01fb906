WITH top AS (
    SELECT cat_title FROM category ORDER BY cat_pages DESC, cat_id LIMIT 10
), dated AS (
    SELECT rev_page AS page_id, max(try_strptime(left(rev_timestamp, 8), '%Y%m%d')::DATE) AS day
    FROM revision GROUP BY rev_page
), member AS (
    SELECT page_id, page_title, day FROM page JOIN dated USING (page_id)
    WHERE page_id IN (SELECT cl_from FROM categorylinks JOIN top ON cl_to = cat_title)
)
SELECT s.page_id, s.page_title, s.day AS last_revision, max(t.day - s.day) AS days_outdated
FROM member s JOIN pagelinks ON pl_from = s.page_id JOIN member t ON t.page_title = pl_title
WHERE t.day > s.day
GROUP BY ALL
