SELECT province, cspcid, date_from, date_to,
       arg_max(new_price, (batch_id, row_no)) AS new_price, arg_max(price_diff, (batch_id, row_no)) AS price_diff,
       count(*) AS row_count, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM offer_updates
WHERE cspcid IS NOT NULL AND date_from IS NOT NULL AND date_to IS NOT NULL
GROUP BY ALL
