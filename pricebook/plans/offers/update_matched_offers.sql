SELECT offer_id, province, cspcid, date_from, date_to,
       coalesce(u.new_price, o.new_price) AS new_price, coalesce(u.price_diff, o.price_diff) AS price_diff,
       batch_id IS NOT NULL AS matched
FROM offers o LEFT JOIN offer_updates u USING (province, cspcid, date_from, date_to)
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY batch_id DESC, row_no DESC) = 1
