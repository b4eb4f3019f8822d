WITH list_rows AS (
    SELECT offer_id, new_price, price_diff, price_date, wholesale
    FROM offers o
    LEFT JOIN price_history h ON h.cspcid = o.cspcid AND wholesale IS NOT NULL AND price_date <= date_from
    WHERE province = 'SK' AND o.cspcid IS NOT NULL AND date_from IS NOT NULL AND new_price IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY offer_id ORDER BY price_date DESC) = 1
)
SELECT offer_id, price_date AS list_date, min(wholesale) AS min_wholesale, max(wholesale) AS max_wholesale,
       CASE WHEN price_date IS NULL THEN 'no_list'
            WHEN bool_or(wholesale = new_price) THEN 'before_savings'
            WHEN bool_or(wholesale = new_price + price_diff) THEN 'after_savings'
            ELSE 'differs' END AS basis
FROM list_rows
GROUP BY offer_id, price_date
