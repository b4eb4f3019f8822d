SELECT *, 1::BIGINT AS copies
FROM price_catalog
WHERE cspcid IS NOT NULL AND pid IS NOT NULL
UNION ALL
SELECT *, count(*) OVER same_line AS copies
FROM price_catalog
WHERE cspcid IS NULL OR pid IS NULL
WINDOW same_line AS (PARTITION BY cspcid, pid, description, size_id, multiple, supplier, province)
QUALIFY row_number() OVER (same_line ORDER BY price_date DESC NULLS LAST, catalog_id DESC) = 1
