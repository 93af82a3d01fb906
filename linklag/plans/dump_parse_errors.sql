WITH lines AS (
    SELECT path, line_no, line FROM dump_lines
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
)
SELECT path, line_no FROM checked WHERE NOT good
