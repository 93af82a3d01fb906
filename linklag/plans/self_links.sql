SELECT DISTINCT l.pl_from, l.pl_namespace, l.pl_title
FROM pagelinks l JOIN page p
  ON p.page_id = l.pl_from AND p.page_namespace = l.pl_namespace AND p.page_title = l.pl_title
