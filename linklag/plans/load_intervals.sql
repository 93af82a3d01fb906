WITH loads AS (SELECT DISTINCT wiki, table_name, date_inserted FROM table_dates)
SELECT a.wiki, a.table_name, a.date_inserted,
       (SELECT max(b.date_inserted) FROM loads b
        WHERE b.wiki = a.wiki AND b.table_name = a.table_name AND b.date_inserted < a.date_inserted) AS previous_date,
       CAST(date_diff('day',
            (SELECT max(b.date_inserted) FROM loads b
             WHERE b.wiki = a.wiki AND b.table_name = a.table_name AND b.date_inserted < a.date_inserted),
            a.date_inserted) AS BIGINT) AS days_since_previous
FROM loads a
