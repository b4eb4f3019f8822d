SELECT file_path, first_value(file_path) OVER by_arrival AS original_path,
       octet_length(file_bytes) AS size_bytes, count(*) OVER (PARTITION BY file_bytes) AS copies
FROM workbooks
WINDOW by_arrival AS (PARTITION BY file_bytes ORDER BY arrived_at, file_path)
QUALIFY row_number() OVER by_arrival > 1
