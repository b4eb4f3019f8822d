WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY price_date NULLS FIRST, catalog_id NULLS LAST, batch_id, row_no) AS turn
    FROM (FROM price_catalog UNION ALL BY NAME FROM price_updates)
    WHERE cspcid IS NOT NULL AND pid IS NOT NULL
)
SELECT arg_max(price_date, turn) AS price_date,
       cspcid, pid,
       arg_max(nullif(description, ''), turn) AS description,
       arg_max(size_id, turn) AS size_id,
       arg_max(deposit, turn) AS deposit,
       arg_max(wholesale, turn) AS wholesale,
       arg_max(nullif(category, ''), turn) AS category,
       arg_max(nullif(product_group, ''), turn) AS product_group,
       arg_max(nullif(supplier, ''), turn) AS supplier,
       arg_max(nullif(sweetness, ''), turn) AS sweetness,
       arg_max(alcohol, turn) AS alcohol,
       arg_max(multiple, turn) AS multiple,
       arg_max(nullif(province, ''), turn) AS province,
       first(lto ORDER BY catalog_id DESC NULLS LAST) AS lto
FROM ordered
GROUP BY cspcid, pid
