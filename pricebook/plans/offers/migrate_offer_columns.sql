SELECT province, cspcid, date_from, date_to, new_price, price_diff FROM offer_updates
UNION ALL
SELECT NULL, cspcid, NULL, NULL, new_price, price_diff FROM undated_offers
