WITH links AS (
    SELECT pl_from, pl_namespace, pl_title, min(pl_from_namespace) AS pl_from_namespace
    FROM pagelinks GROUP BY pl_from, pl_namespace, pl_title
)
SELECT pl_from_namespace, pl_namespace, CAST(count(*) AS BIGINT) AS links,
       CAST(count(DISTINCT pl_title) AS BIGINT) AS targets
FROM links
GROUP BY pl_from_namespace, pl_namespace
