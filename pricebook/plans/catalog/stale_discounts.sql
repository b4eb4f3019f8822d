SELECT c.catalog_id, c.province, c.cspcid, c.price_date, c.lto AS stale_lto,
       max(o.date_to) FILTER (o.date_to < c.price_date) AS last_offer_end,
       min(o.date_from) FILTER (o.date_from > c.price_date) AS next_offer_start
FROM price_catalog c
LEFT JOIN offers o ON o.province = c.province AND o.cspcid = c.cspcid AND o.date_from <= o.date_to
WHERE c.lto IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (c.price_date BETWEEN o.date_from AND o.date_to) = 0
