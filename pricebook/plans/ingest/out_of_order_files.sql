WITH dated AS (
    SELECT load_id, file_path,
           nullif(regexp_extract(string_split(file_path, '/')[-1], '[0-9]{8}'), '') AS digits,
           CASE WHEN digits >= '0001' THEN try_strptime(digits, '%Y%m%d')::DATE END AS price_date
    FROM load_files
    WHERE kind = 'price'
)
SELECT *, (SELECT max(price_date) FROM dated earlier WHERE earlier.load_id < dated.load_id) AS newest_before,
       CASE WHEN digits IS NULL THEN 'no_date'
            WHEN price_date IS NULL THEN 'not_a_date'
            WHEN price_date < max(price_date) OVER (ORDER BY load_id) THEN 'late'
            ELSE 'in_order' END AS status
FROM dated
