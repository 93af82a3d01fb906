WITH links AS (SELECT DISTINCT pl_from, pl_namespace, pl_title FROM pagelinks)
SELECT p.page_id,
       CAST((SELECT count(*) FROM links l WHERE l.pl_from = p.page_id) AS BIGINT) AS out_links,
       CAST((SELECT count(*) FROM links l
             WHERE l.pl_namespace = p.page_namespace AND l.pl_title = p.page_title) AS BIGINT) AS in_links
FROM page p
