WITH sheets AS (
    SELECT file_path, cells AS headers
    FROM sheet_rows
    WHERE kind = 'offer' AND row_no = 1 AND list_has_all(cells, [
        'WPP Start Date', 'WPP End Date', 'Item No.', 'Wholesale Base Price', 'WPP Savings'])
), bound AS (
    SELECT file_path, header, max(col_no) AS col_no
    FROM (SELECT file_path, unnest(headers) AS header, generate_subscripts(headers, 1) AS col_no FROM sheets)
    WHERE header IS NOT NULL
    GROUP BY ALL
), readings AS (
    SELECT file_path, row_no, header, cells[col_no] AS text,
           CASE WHEN length(text) <= 32 THEN text END AS item,
           CASE WHEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(text) >= '0001'
                THEN try_cast(trim(text) AS DATE) END AS day,
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(text) AS DECIMAL(12, 5)) END AS amount
    FROM sheet_rows JOIN bound USING (file_path)
    WHERE kind = 'offer' AND row_no > 1
      AND header IN ('WPP Start Date', 'WPP End Date', 'Item No.', 'Wholesale Base Price', 'WPP Savings')
)
SELECT file_path, row_no, 'SK' AS province,
       max(item) FILTER (header = 'Item No.') AS cspcid,
       max(day) FILTER (header = 'WPP Start Date') AS date_from,
       max(day) FILTER (header = 'WPP End Date') AS date_to,
       max(amount) FILTER (header = 'Wholesale Base Price') AS new_price,
       max(amount) FILTER (header = 'WPP Savings') AS price_diff,
       bool_and(text IS NULL OR CASE WHEN header = 'Item No.' THEN item IS NOT NULL
                                     WHEN header LIKE '%Date' THEN day IS NOT NULL
                                     ELSE amount IS NOT NULL END) AS row_ok
FROM readings
GROUP BY file_path, row_no
HAVING count(text) > 0
