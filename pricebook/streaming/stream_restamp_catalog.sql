WITH current_offers AS (
    SELECT DISTINCT ON (province, cspcid, date_from, date_to) *
    FROM (FROM offers UNION ALL BY NAME FROM offer_updates)
    ORDER BY price_diff IS NULL, batch_id DESC NULLS LAST, row_no DESC, price_diff DESC
)
SELECT catalog_id, c.province, c.cspcid, pid, price_date,
       if(o.cspcid IS NULL, c.lto, o.price_diff) AS lto, o.cspcid IS NOT NULL AS matched
FROM price_catalog c
LEFT JOIN current_offers o
  ON o.province = c.province AND o.cspcid = c.cspcid AND c.price_date BETWEEN o.date_from AND o.date_to
QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY o.date_from DESC, o.date_to) = 1
