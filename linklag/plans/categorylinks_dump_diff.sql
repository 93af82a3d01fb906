WITH new AS (
WITH lines AS (
        SELECT path, line_no, line FROM dump_lines WHERE path = (SELECT path FROM dump_lines WHERE regexp_matches(path, '^(?:.*/)?landing/plainwiki/[0-9]{8}/[^/]+-latest-categorylinks\.sql\.gz$') ORDER BY regexp_extract(path, '/([0-9]{8})/', 1) DESC, path DESC LIMIT 1)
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
           CAST(CASE WHEN f[list_position(columns, 'cl_from')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cl_from')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cl_from')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cl_from')] END AS BIGINT) AS cl_from,
           CAST(CASE WHEN f[list_position(columns, 'cl_to')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cl_to')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cl_to')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cl_to')] END AS VARCHAR) AS cl_to,
           CAST(CASE WHEN f[list_position(columns, 'cl_sortkey')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cl_sortkey')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cl_sortkey')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cl_sortkey')] END AS VARCHAR) AS cl_sortkey,
           CAST(strptime(CASE WHEN f[list_position(columns, 'cl_timestamp')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cl_timestamp')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cl_timestamp')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cl_timestamp')] END, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS cl_timestamp,
           CAST(CASE WHEN f[list_position(columns, 'cl_sortkey_prefix')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cl_sortkey_prefix')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cl_sortkey_prefix')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cl_sortkey_prefix')] END AS VARCHAR) AS cl_sortkey_prefix,
           CAST(CASE WHEN f[list_position(columns, 'cl_collation')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cl_collation')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cl_collation')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cl_collation')] END AS VARCHAR) AS cl_collation,
           CAST(CASE WHEN f[list_position(columns, 'cl_type')] = 'NULL' THEN NULL WHEN starts_with(f[list_position(columns, 'cl_type')], '''') THEN array_to_string(list_transform(string_split(f[list_position(columns, 'cl_type')][2:-2], '\\'), lambda p: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(p, '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\t', chr(9), 'g'), '\\Z', chr(26), 'g'), '(?s)\\(.)', '\1', 'g')), '\') ELSE f[list_position(columns, 'cl_type')] END AS VARCHAR) AS cl_type
    FROM exploded
    
),
n AS (SELECT DISTINCT cl_from, cl_to FROM new),
o AS (SELECT DISTINCT cl_from, cl_to FROM categorylinks)
SELECT cl_from, cl_to, 'added' AS change FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL
SELECT cl_from, cl_to, 'removed' AS change FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
