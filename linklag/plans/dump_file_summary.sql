WITH lines AS (
    SELECT path, line_no, line FROM dump_lines WHERE regexp_matches(path, '^(?:.*/)?landing/([^/]+)/([0-9]{8})/([^/]+)-latest-([^/]+)\.sql\.gz$')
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
per_file AS (
    SELECT path, count(*) AS insert_lines, count(*) FILTER (WHERE NOT good) AS bad_lines,
           coalesce(sum(len(tuples)) FILTER (WHERE good), 0) AS rows
    FROM checked GROUP BY path
),
ends AS (SELECT path, arg_max(line, line_no) AS last_line FROM lines GROUP BY path)
SELECT e.path,
       regexp_extract(e.path, '^(?:.*/)?landing/([^/]+)/', 1) AS wiki,
       strptime(regexp_extract(e.path, '/([0-9]{8})/', 1), '%Y%m%d')::DATE AS dump_date,
       regexp_extract(e.path, '-latest-([^/]+)\.sql\.gz$', 1) AS table_name,
       coalesce(c.columns, []::VARCHAR[]) AS columns,
       CAST(coalesce(p.insert_lines, 0) AS BIGINT) AS insert_lines,
       CAST(coalesce(p.bad_lines, 0) AS BIGINT) AS bad_lines,
       CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
       starts_with(e.last_line, '-- Dump completed') AS complete
FROM ends e LEFT JOIN cols c ON c.path = e.path LEFT JOIN per_file p ON p.path = e.path
