SELECT k.cat_id, k.cat_title, k.cat_pages
FROM category k
WHERE NOT EXISTS (SELECT 1 FROM categorylinks c WHERE c.cl_to = k.cat_title)
