SELECT k.cat_id, k.cat_title, k.cat_pages,
       CAST(count(DISTINCT c.cl_from) AS BIGINT) AS member_pages,
       k.cat_pages - count(DISTINCT c.cl_from) AS drift
FROM category k LEFT JOIN categorylinks c ON c.cl_to = k.cat_title AND c.cl_type = 'page'
GROUP BY k.cat_id, k.cat_title, k.cat_pages
