WITH usual AS (
    SELECT cspcid, pid, list_sort(list(wholesale))[(count(*) + 1) // 2] AS usual_price
    FROM price_history
    WHERE wholesale > 0
    GROUP BY cspcid, pid
    HAVING count(*) >= 5
)
SELECT history_id, cspcid, pid, price_date, wholesale, usual_price,
       CASE WHEN wholesale <= 0 THEN 'not_positive'
            WHEN wholesale >= 5 * usual_price THEN 'high'
            WHEN 5 * wholesale <= usual_price THEN 'low' END AS reason
FROM price_history JOIN usual USING (cspcid, pid)
WHERE reason IS NOT NULL
