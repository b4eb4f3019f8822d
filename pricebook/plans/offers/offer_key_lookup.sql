SELECT lookup_id, count(offer_id) OVER (PARTITION BY lookup_id) AS match_count, offer_id, new_price, price_diff
FROM (SELECT DISTINCT * FROM lookups) LEFT JOIN offers USING (province, cspcid, date_from, date_to)
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY offer_id) = 1
