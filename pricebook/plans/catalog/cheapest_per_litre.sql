WITH priced AS (
    -- Integer arithmetic in hundred-thousandths, because DuckDB divides decimals as doubles.
    SELECT coalesce(product_group, '') AS product_group, coalesce(category, '') AS category, catalog_id, cspcid, pid,
           (2000 * (wholesale * 100000)::HUGEINT + size_id) // (2 * size_id::HUGEINT) AS scaled
    FROM price_catalog
    WHERE cspcid IS NOT NULL AND pid IS NOT NULL AND wholesale > 0 AND size_id > 0
)
SELECT product_group, category,
       (row_number() OVER (PARTITION BY product_group, category ORDER BY scaled, catalog_id))::INT AS place,
       catalog_id, cspcid, pid, (scaled::DECIMAL(20, 0) * 0.00001)::DECIMAL(15, 5) AS price_per_litre
FROM priced
QUALIFY place <= 10
