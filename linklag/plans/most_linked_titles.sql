WITH demand AS (
    SELECT pl_namespace, pl_title, count(DISTINCT pl_from) AS linking_pages
    FROM pagelinks GROUP BY pl_namespace, pl_title
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY linking_pages DESC, pl_namespace, pl_title) AS link_rank
    FROM demand
)
SELECT CAST(link_rank AS BIGINT) AS link_rank, pl_namespace, pl_title,
       CAST(linking_pages AS BIGINT) AS linking_pages,
       EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = r.pl_namespace AND p.page_title = r.pl_title) AS target_exists
FROM ranked r
WHERE link_rank <= 100
