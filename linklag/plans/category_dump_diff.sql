WITH new AS (
WITH lines AS (
        SELECT path, line_no, line FROM dump_lines WHERE path = (SELECT path FROM dump_lines WHERE regexp_matches(path, '^(?:.*/)?landing/plainwiki/[0-9]{8}/[^/]+-latest-category\.sql\.gz$') ORDER BY regexp_extract(path, '/([0-9]{8})/', 1) DESC, path DESC LIMIT 1)
    ),
    cols AS (
        SELECT path, list(regexp_extract(line, '^\s+`([^`]+)`\s', 1) ORDER BY line_no) AS columns
        FROM lines WHERE regexp_matches(line, '^\s+`[^`]+`\s') GROUP BY path
    ),
    ins AS (
        SELECT l.path, l.line_no, regexp_extract(l.line, '(?s)^INSERT INTO `[^`]*` VALUES (.*)$', 1) AS vals,
               coalesce(c.columns, []::VARCHAR[]) AS columns
        FROM lines l LEFT JOIN cols c ON c.path = l.path
        WHERE starts_with(l.line, 'INSERT INTO ')
    ),
    split AS (
        SELECT *, regexp_extract_all(vals, '(?s)\((?:[^''()]|''(?:[^''\\]|\\.)*'')*\)') AS raw FROM ins
    ),
    fielded AS (
        SELECT *, list_transform(raw, lambda t: regexp_extract_all(t[2:-2],
            '(?s)''(?:[^''\\]|\\.)*''|NULL|-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?')) AS tuples
        FROM split
    ),
    checked AS (
        SELECT *, len(raw) > 0 AND array_to_string(raw, ',') || ';' = rtrim(vals)
                  AND list_bool_and(list_transform(raw, lambda t, i:
                      len(tuples[i]) = len(columns) AND '(' || array_to_string(tuples[i], ',') || ')' = t)) AS good
        FROM fielded
    ),
    exploded AS (SELECT path, columns, unnest(tuples) AS f FROM checked WHERE good)
    SELECT path, strptime(regexp_extract(path, '/([0-9]{8})/', 1), '%Y%m%d')::DATE AS dump_date,
           CAST(CASE WHEN f[list_position(columns, 'cat_id')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cat_id')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cat_id')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cat_id')] END AS BIGINT) AS cat_id,
           CAST(CASE WHEN f[list_position(columns, 'cat_title')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cat_title')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cat_title')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cat_title')] END AS VARCHAR) AS cat_title,
           CAST(CASE WHEN f[list_position(columns, 'cat_pages')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cat_pages')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cat_pages')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cat_pages')] END AS BIGINT) AS cat_pages,
           CAST(CASE WHEN f[list_position(columns, 'cat_subcats')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cat_subcats')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cat_subcats')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cat_subcats')] END AS BIGINT) AS cat_subcats,
           CAST(CASE WHEN f[list_position(columns, 'cat_files')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cat_files')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cat_files')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cat_files')] END AS BIGINT) AS cat_files
    FROM exploded
    
)
SELECT coalesce(o.cat_id, n.cat_id) AS cat_id,
       CASE WHEN o.cat_id IS NULL THEN 'added' WHEN n.cat_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.cat_title AS old_title, n.cat_title AS new_title, o.cat_pages AS old_pages, n.cat_pages AS new_pages
FROM category o FULL OUTER JOIN new n ON o.cat_id = n.cat_id
WHERE o.cat_id IS NULL OR n.cat_id IS NULL
   OR o.cat_title IS DISTINCT FROM n.cat_title OR o.cat_pages IS DISTINCT FROM n.cat_pages
   OR o.cat_subcats IS DISTINCT FROM n.cat_subcats OR o.cat_files IS DISTINCT FROM n.cat_files
