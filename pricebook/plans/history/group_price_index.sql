WITH prices AS (
    SELECT DISTINCT ON (cspcid, pid, price_date) *
    FROM price_history WHERE cspcid IS NOT NULL AND pid IS NOT NULL AND wholesale > 0 ORDER BY history_id DESC
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY price_date) AS list_no FROM prices
), links AS (
    SELECT p.product_group, p.price_date, count(earlier.wholesale) AS matched_products,
           coalesce(geomean(p.wholesale::DOUBLE / earlier.wholesale::DOUBLE), 1) AS link
    FROM numbered p
    LEFT JOIN numbered earlier
      ON earlier.cspcid = p.cspcid AND earlier.pid = p.pid AND earlier.list_no = p.list_no - 1
    GROUP BY p.product_group, p.price_date
)
SELECT *, 100 * product(link) OVER (PARTITION BY product_group ORDER BY price_date) AS price_index
FROM links
