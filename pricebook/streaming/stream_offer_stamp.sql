SELECT batch_id, row_no, u.province, u.cspcid, pid, price_date, wholesale, offer_id, price_diff AS lto
FROM price_updates u
LEFT JOIN offers o
  ON o.province = u.province AND o.cspcid = u.cspcid AND price_date BETWEEN o.date_from AND o.date_to
QUALIFY row_number() OVER (
    PARTITION BY batch_id, row_no ORDER BY o.date_from DESC, o.date_to, o.price_diff DESC NULLS LAST, offer_id) = 1
