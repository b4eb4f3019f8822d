WITH last_values AS (
    SELECT cspcid, pid,
           arg_max(price_date, (batch_id, row_no)) AS price_date,
           arg_max(nullif(description, ''), (batch_id, row_no)) AS description,
           arg_max(size_id, (batch_id, row_no)) AS size_id,
           arg_max(deposit, (batch_id, row_no)) AS deposit,
           arg_max(wholesale, (batch_id, row_no)) AS wholesale,
           arg_max(nullif(category, ''), (batch_id, row_no)) AS category,
           arg_max(nullif(product_group, ''), (batch_id, row_no)) AS product_group,
           arg_max(nullif(supplier, ''), (batch_id, row_no)) AS supplier,
           arg_max(nullif(sweetness, ''), (batch_id, row_no)) AS sweetness,
           arg_max(alcohol, (batch_id, row_no)) AS alcohol,
           arg_max(multiple, (batch_id, row_no)) AS multiple,
           arg_max(nullif(province, ''), (batch_id, row_no)) AS province
    FROM price_updates
    GROUP BY cspcid, pid
), starting_rows AS (
    SELECT * FROM price_catalog
    UNION ALL BY NAME
    SELECT * FROM price_updates u
    WHERE NOT EXISTS (FROM price_catalog c WHERE c.cspcid = u.cspcid AND c.pid = u.pid)
    QUALIFY cspcid IS NULL OR pid IS NULL
         OR row_number() OVER (PARTITION BY cspcid, pid ORDER BY batch_id, row_no) = 1
)
SELECT s.catalog_id,
       coalesce(v.price_date, s.price_date) AS price_date,
       s.cspcid, s.pid,
       coalesce(v.description, s.description) AS description,
       coalesce(v.size_id, s.size_id) AS size_id,
       coalesce(v.deposit, s.deposit) AS deposit,
       coalesce(v.wholesale, s.wholesale) AS wholesale,
       coalesce(v.category, s.category) AS category,
       coalesce(v.product_group, s.product_group) AS product_group,
       coalesce(v.supplier, s.supplier) AS supplier,
       coalesce(v.sweetness, s.sweetness) AS sweetness,
       coalesce(v.alcohol, s.alcohol) AS alcohol,
       coalesce(v.multiple, s.multiple) AS multiple,
       coalesce(v.province, s.province) AS province,
       s.lto,
       CASE WHEN s.catalog_id IS NULL THEN 'inserted'
            WHEN v.cspcid IS NOT NULL THEN 'updated'
            ELSE 'untouched' END AS action
FROM starting_rows s
LEFT JOIN last_values v ON v.cspcid = s.cspcid AND v.pid = s.pid
