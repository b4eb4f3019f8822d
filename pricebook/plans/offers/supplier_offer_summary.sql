WITH suppliers AS (
    SELECT DISTINCT ON (cspcid) cspcid, supplier
    FROM price_catalog WHERE supplier <> '' ORDER BY price_date DESC NULLS LAST, catalog_id DESC
)
SELECT coalesce(supplier, '') AS supplier, date_trunc('quarter', date_from)::DATE AS quarter_start,
       count(*) AS offer_count, count(DISTINCT cspcid) AS item_count,
       avg(price_diff) AS mean_savings, max(price_diff) AS max_savings
FROM offers LEFT JOIN suppliers USING (cspcid)
WHERE cspcid IS NOT NULL AND date_from IS NOT NULL
GROUP BY ALL
