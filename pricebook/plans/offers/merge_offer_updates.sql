WITH table_rows AS (
    SELECT * FROM offers
    UNION ALL BY NAME
    SELECT * FROM offer_updates ANTI JOIN offers USING (province, cspcid, date_from, date_to)
    QUALIFY cspcid IS NULL OR date_from IS NULL OR date_to IS NULL
         OR batch_id = min(batch_id) OVER (PARTITION BY province, cspcid, date_from, date_to)
), last_of_batch AS (
    SELECT * FROM offer_updates
    QUALIFY row_no = max(row_no) OVER (PARTITION BY province, cspcid, date_from, date_to, batch_id)
)
SELECT t.offer_id, t.province, t.cspcid, t.date_from, t.date_to,
       coalesce(arg_max(u.new_price, u.batch_id), t.new_price) AS new_price,
       coalesce(arg_max(u.price_diff, u.batch_id), t.price_diff) AS price_diff,
       CASE WHEN t.offer_id IS NULL THEN 'inserted'
            WHEN count(u.batch_id) > 0 THEN 'updated'
            ELSE 'untouched' END AS action
FROM table_rows t
LEFT JOIN last_of_batch u
  ON u.province = t.province AND u.cspcid = t.cspcid AND u.date_from = t.date_from AND u.date_to = t.date_to
 AND (t.batch_id IS NULL OR u.batch_id > t.batch_id)
GROUP BY t.offer_id, t.batch_id, t.row_no, t.province, t.cspcid, t.date_from, t.date_to, t.new_price, t.price_diff
