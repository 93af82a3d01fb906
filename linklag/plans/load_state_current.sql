SELECT wiki, table_name, max(date_inserted) AS date_inserted
FROM table_dates GROUP BY wiki, table_name
