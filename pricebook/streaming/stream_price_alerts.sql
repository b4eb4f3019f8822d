WITH steps AS (
    SELECT batch_id, row_no, cspcid, pid, arrived_at,
           lag(wholesale) OVER (PARTITION BY cspcid, pid ORDER BY arrived_at, batch_id, row_no) AS old_price,
           wholesale AS new_price
    FROM price_updates
    WHERE cspcid IS NOT NULL AND pid IS NOT NULL AND wholesale > 0
)
SELECT *, if(new_price > old_price, 'up', 'down') AS direction
FROM steps
WHERE 5 * abs(new_price - old_price) >= old_price
