WITH links AS (
    SELECT pl_from, pl_namespace, pl_title, min(pl_from_namespace) AS pl_from_namespace
    FROM pagelinks GROUP BY pl_from, pl_namespace, pl_title
),
numbered AS (
    SELECT pl_from AS source_page_id, pl_from_namespace AS source_namespace,
           pl_title AS target_page_title, pl_namespace AS target_namespace,
           CAST(row_number() OVER (PARTITION BY pl_title ORDER BY pl_from, pl_namespace) AS BIGINT) AS link_position
    FROM links
)
SELECT * FROM numbered
ORDER BY target_page_title, source_page_id, target_namespace
LIMIT 100000
