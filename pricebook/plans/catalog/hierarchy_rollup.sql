WITH catalog AS (
    SELECT coalesce(product_group, '') AS upper_level, coalesce(category, '') AS lower_level,
           nullif(supplier, '') AS supplier, lto, CASE WHEN wholesale > 0 THEN wholesale END AS price
    FROM price_catalog
)
SELECT CASE grouping(upper_level, lower_level) WHEN 0 THEN 'category' WHEN 1 THEN 'group' ELSE 'all' END AS grain,
       coalesce(upper_level, '') AS product_group, coalesce(lower_level, '') AS category,
       count(*) AS row_count, count(DISTINCT supplier) AS supplier_count, count(*) FILTER (lto > 0) AS discounted,
       min(price) AS min_price, median(price::DOUBLE) AS median_price, avg(price) AS mean_price,
       max(price) AS max_price
FROM catalog
GROUP BY ROLLUP (upper_level, lower_level)
