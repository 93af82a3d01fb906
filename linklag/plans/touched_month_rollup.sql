WITH dated AS (
    SELECT strftime(try_strptime(substr(page_touched, 1, 8), '%Y%m%d'), '%Y-%m') AS month, page_namespace
    FROM page
    WHERE regexp_full_match(substr(page_touched, 1, 8), '[0-9]{8}')
      AND try_strptime(substr(page_touched, 1, 8), '%Y%m%d') IS NOT NULL
)
SELECT month, page_namespace, CAST(count(*) AS BIGINT) AS pages
FROM dated
GROUP BY ROLLUP (month, page_namespace)
