WITH cells AS (
    SELECT *, column_name IN ('size_id', 'deposit', 'wholesale', 'alcohol', 'multiple') AS is_number
    FROM (SELECT price_date, COLUMNS(* EXCLUDE (history_id, price_date))::VARCHAR FROM price_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (price_date))))
)
SELECT price_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(*) FILTER (is_number AND try_cast(value AS DOUBLE) <= 0) AS nonpositive_count,
       count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY ALL
