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
rows AS (SELECT DISTINCT wiki, fetched_at, html FROM dump_listing),
per_fetch AS (SELECT wiki, fetched_at, count(DISTINCT table_name) AS n FROM tracked GROUP BY wiki, fetched_at),
flagged AS (
    SELECT r.wiki, r.fetched_at, r.html IS NULL AS failed,
           r.html IS NOT NULL AND NOT contains(r.html, '</html>') AS truncated,
           r.html IS NOT NULL AND coalesce(p.n, 0) < 4 AS incomplete,
           r.html IS NOT NULL AS fetched
    FROM rows r LEFT JOIN per_fetch p ON p.wiki = r.wiki AND p.fetched_at = r.fetched_at
)
SELECT wiki, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE truncated) AS BIGINT) AS truncated,
       CAST(count(*) FILTER (WHERE incomplete) AS BIGINT) AS incomplete,
       max(fetched_at) FILTER (WHERE fetched AND NOT truncated AND NOT incomplete) AS last_good_fetch
FROM flagged
GROUP BY wiki
