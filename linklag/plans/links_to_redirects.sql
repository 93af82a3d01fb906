SELECT DISTINCT l.pl_from, l.pl_namespace, l.pl_title, p.page_id AS redirect_page_id
FROM pagelinks l JOIN page p
  ON p.page_namespace = l.pl_namespace AND p.page_title = l.pl_title
WHERE p.page_is_redirect = 1
