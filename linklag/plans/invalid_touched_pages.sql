SELECT page_id, page_touched,
       CASE WHEN page_touched IS NULL THEN 'null'
            WHEN NOT regexp_full_match(page_touched, '[0-9]{14}') THEN 'format'
            ELSE 'value' END AS reason
FROM page
WHERE page_touched IS NULL
   OR NOT regexp_full_match(page_touched, '[0-9]{14}')
   OR try_strptime(page_touched, '%Y%m%d%H%M%S') IS NULL
