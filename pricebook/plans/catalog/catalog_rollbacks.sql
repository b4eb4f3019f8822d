WITH product_rows AS (
    SELECT *
    FROM (
        (FROM price_catalog QUALIFY catalog_id = min(catalog_id) OVER (PARTITION BY cspcid, pid))
        UNION ALL BY NAME
        FROM price_updates
    )
    WHERE cspcid IS NOT NULL AND pid IS NOT NULL AND wholesale IS NOT NULL
)
SELECT batch_id, row_no, cspcid, pid, lag(price_date) OVER in_turn AS old_price_date, price_date,
       lag(wholesale) OVER in_turn AS old_wholesale, wholesale
FROM product_rows
WINDOW in_turn AS (PARTITION BY cspcid, pid ORDER BY batch_id NULLS FIRST, row_no)
QUALIFY price_date < old_price_date AND wholesale <> old_wholesale
