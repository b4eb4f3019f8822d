WITH affected AS (
    FROM price_catalog WHERE price_date = '2026-06-01' AND province IN ('SK', 'SASK')
), earlier AS (
    SELECT cspcid, pid, arg_max(COLUMNS(* EXCLUDE (history_id, cspcid, pid)), history_id)
    FROM (
        SELECT * REPLACE (nullif(description, '') AS description, nullif(category, '') AS category,
                          nullif(product_group, '') AS product_group, nullif(supplier, '') AS supplier,
                          nullif(sweetness, '') AS sweetness)
        FROM price_history WHERE price_date IS DISTINCT FROM '2026-06-01'
    )
    GROUP BY cspcid, pid
), restored AS (
    SELECT a.catalog_id, e.*, a.province, o.price_diff AS lto
    FROM affected a
    JOIN earlier e ON e.cspcid = a.cspcid AND e.pid = a.pid
    LEFT JOIN offers o
      ON o.province = a.province AND o.cspcid = a.cspcid AND e.price_date BETWEEN o.date_from AND o.date_to
    QUALIFY row_number() OVER (
        PARTITION BY a.catalog_id ORDER BY o.date_from DESC, o.date_to, o.price_diff DESC NULLS LAST) = 1
)
SELECT *, 'untouched' AS action FROM price_catalog ANTI JOIN affected USING (catalog_id)
UNION ALL BY NAME SELECT *, 'restored' AS action FROM restored
UNION ALL BY NAME SELECT *, 'removed' AS action FROM affected ANTI JOIN restored USING (catalog_id)
