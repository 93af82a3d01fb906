WITH lines AS (
    SELECT wiki, fetched_at, unnest(string_split_regex(html, '\r?\n')) AS line
    FROM (SELECT DISTINCT wiki, fetched_at, html FROM dump_listing WHERE html IS NOT NULL)
),
found AS (
    SELECT wiki, fetched_at, unnest(regexp_extract_all(line, '<a href="([^"]*)">[^<]*</a>([^<]*)', 0)) AS a
    FROM lines
),
anchors AS (
    SELECT wiki, fetched_at,
           regexp_extract(a, '<a href="([^"]*)">', 1) AS file_name,
           regexp_extract(a, '</a>([^<]*)', 1) AS after
    FROM found
),
dated AS (
    SELECT wiki, fetched_at, file_name,
           try_strptime(nullif(regexp_extract(after, '([0-9]{1,2}-[A-Za-z]{3}-[0-9]{4})', 1), ''), '%d-%b-%Y')::DATE AS last_modified,
           TRY_CAST(nullif(regexp_extract(after, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\s+[0-9]{1,2}:[0-9]{2}\s+([0-9]+)', 1), '') AS BIGINT) AS size_bytes
    FROM anchors
    WHERE file_name <> '../'
),
tracked AS (
    SELECT d.*, t.table_name
    FROM dated d
    JOIN (VALUES ('page'), ('pagelinks'), ('category'), ('categorylinks')) t(table_name)
      ON d.file_name = d.wiki || '-latest-' || t.table_name || '.sql.gz'
),
current AS (
    SELECT wiki, max(fetched_at) AS fetched_at FROM dump_listing WHERE html IS NOT NULL GROUP BY wiki
),
listed AS (
    SELECT t.wiki, t.table_name, t.last_modified, t.size_bytes
    FROM tracked t JOIN current c ON c.wiki = t.wiki AND c.fetched_at = t.fetched_at
),
state AS (SELECT wiki, table_name, max(date_inserted) AS date_inserted FROM table_dates GROUP BY wiki, table_name),
tracked_names(table_name) AS (VALUES ('page'), ('pagelinks'), ('category'), ('categorylinks'))
SELECT 'plainwiki' AS wiki, t.table_name,
       CASE WHEN l.last_modified IS NOT NULL AND (s.date_inserted IS NULL OR l.last_modified > s.date_inserted)
            THEN l.last_modified ELSE s.date_inserted END AS date_inserted
FROM tracked_names t
LEFT JOIN listed l ON l.wiki = 'plainwiki' AND l.table_name = t.table_name
LEFT JOIN state s ON s.wiki = 'plainwiki' AND s.table_name = t.table_name
