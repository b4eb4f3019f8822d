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
               COLUMNS(['description', 'size_id', 'deposit', 'wholesale', 'category', 'product_group',
                        'supplier', 'sweetness', 'alcohol', 'multiple'])::VARCHAR
        FROM product_rows
    ) UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (COLUMNS(* EXCLUDE (cspcid, pid, turn, batch_id, row_no, list_date))))
)
SELECT cspcid, pid, field_name, batch_id AS source_batch_id, row_no AS source_row_no, list_date AS source_date
FROM fields
WINDOW field AS (PARTITION BY cspcid, pid, field_name)
QUALIFY turn = max(turn) FILTER (value <> '') OVER field AND turn < max(turn) OVER field
