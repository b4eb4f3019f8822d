SELECT history_id, h.cspcid, pid, price_date, wholesale,
       count(offer_id) OVER (PARTITION BY history_id) AS offer_count, offer_id, price_diff AS lto
FROM price_history h
LEFT JOIN offers o ON o.province = 'SK' AND o.cspcid = h.cspcid AND price_date BETWEEN o.date_from AND o.date_to
QUALIFY row_number() OVER (
    PARTITION BY history_id ORDER BY o.date_from DESC, o.date_to, o.price_diff DESC NULLS LAST, offer_id) = 1
