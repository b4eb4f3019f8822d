WITH product_rows AS (
    SELECT *, row_number() OVER (PARTITION BY cspcid, pid ORDER BY batch_id NULLS FIRST, row_no) AS turn
    FROM (
        (FROM price_catalog QUALIFY catalog_id = min(catalog_id) OVER (PARTITION BY cspcid, pid))
        UNION ALL BY NAME
        FROM price_updates
    )
    WHERE cspcid IS NOT NULL AND pid IS NOT NULL
), fields AS (
    SELECT *
    FROM (
        SELECT cspcid, pid, turn, batch_id, row_no, price_date AS list_date,
               COLUMNS(['price_date', 'description', 'size_id', 'deposit', 'wholesale', 'category',
                        'product_group', 'supplier', 'sweetness', 'alcohol',
                        'multiple', 'province'])::VARCHAR
        FROM product_rows
    ) UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (COLUMNS(* EXCLUDE (cspcid, pid, turn, batch_id, row_no, list_date))))
), steps AS (
    SELECT *, lag(value) OVER (PARTITION BY cspcid, pid, field_name ORDER BY turn) AS old_value
    FROM fields
    WHERE turn = 1 OR value <> ''
), effects AS (
    SELECT batch_id, row_no,
           CASE WHEN min(turn) = 1 THEN 'inserted'
                WHEN bool_or(value IS DISTINCT FROM old_value) THEN 'changed' END AS effect
    FROM steps
    GROUP BY batch_id, row_no
)
SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (cspcid IS NULL OR pid IS NULL) AS keyless,
       count(*) FILTER (effect = 'inserted') AS inserted,
       count(*) FILTER (effect = 'changed') AS changed,
       row_count - keyless - inserted - changed AS unchanged
FROM price_updates LEFT JOIN effects USING (batch_id, row_no)
GROUP BY batch_id
