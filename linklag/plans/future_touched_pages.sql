SELECT page_id, page_title, try_strptime(page_touched, '%Y%m%d%H%M%S') AS touched
FROM page
WHERE regexp_full_match(page_touched, '[0-9]{14}')
  AND try_strptime(page_touched, '%Y%m%d%H%M%S') > TIMESTAMP '2020-07-01 00:00:00'
