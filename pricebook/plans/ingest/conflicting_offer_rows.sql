SELECT batch_id, cspcid, province, date_from, date_to, count(*) AS row_count,
       count(DISTINCT (new_price, price_diff)) AS variants, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM offer_updates
WHERE cspcid IS NOT NULL AND date_from IS NOT NULL AND date_to IS NOT NULL
GROUP BY ALL
HAVING variants > 1
