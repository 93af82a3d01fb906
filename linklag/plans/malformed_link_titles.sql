SELECT DISTINCT pl_from, pl_namespace, pl_title,
       CASE WHEN contains(pl_title, ' ') THEN 'space' ELSE 'lowercase' END AS reason
FROM pagelinks
WHERE contains(pl_title, ' ') OR regexp_matches(pl_title, '^\p{Ll}')
