SELECT c.* REPLACE (if(o.offer_id IS NULL, c.lto, o.price_diff) AS lto), o.offer_id IS NOT NULL AS matched
FROM price_catalog c
LEFT JOIN offers o
  ON o.province = c.province AND o.cspcid = c.cspcid AND c.price_date BETWEEN o.date_from AND o.date_to
QUALIFY row_number() OVER (
    PARTITION BY c.catalog_id ORDER BY o.date_from DESC, o.date_to, o.price_diff DESC NULLS LAST) = 1
