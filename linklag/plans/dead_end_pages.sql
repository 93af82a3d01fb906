SELECT p.page_id, p.page_title
FROM page p
WHERE p.page_namespace = 0 AND p.page_is_redirect = 0
  AND NOT EXISTS (SELECT 1 FROM pagelinks l WHERE l.pl_from = p.page_id)
