SELECT max(price_date) AS price_date, cspcid, pid,
       arg_max(nullif(description, ''), (price_date, history_id)) AS description,
       arg_max(size_id, (price_date, history_id)) AS size_id,
       arg_max(deposit, (price_date, history_id)) AS deposit,
       arg_max(wholesale, (price_date, history_id)) AS wholesale,
       arg_max(nullif(category, ''), (price_date, history_id)) AS category,
       arg_max(nullif(product_group, ''), (price_date, history_id)) AS product_group,
       arg_max(nullif(supplier, ''), (price_date, history_id)) AS supplier,
       arg_max(nullif(sweetness, ''), (price_date, history_id)) AS sweetness,
       arg_max(alcohol, (price_date, history_id)) AS alcohol,
       arg_max(multiple, (price_date, history_id)) AS multiple,
       min(price_date) AS first_date, count(DISTINCT price_date) AS list_count
FROM price_history
WHERE price_date <= DATE '2025-06-30' AND cspcid IS NOT NULL AND pid IS NOT NULL
GROUP BY cspcid, pid
