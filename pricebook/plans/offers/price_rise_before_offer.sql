WITH list_prices AS (
    SELECT cspcid, price_date, min(wholesale) AS price FROM price_history WHERE wholesale > 0 GROUP BY ALL
), compared AS (
    SELECT offer_id, cspcid, date_from, price_diff,
           arg_max(price, price_date) FILTER (price_date <= date_from - 60) AS price_before,
           arg_max(price, price_date) FILTER (price_date <= date_from) AS price_at_start
    FROM offers JOIN list_prices USING (cspcid)
    WHERE province = 'SK' AND price_diff > 0
    GROUP BY ALL
)
SELECT *, price_at_start - price_before >= price_diff AS cancels_savings
FROM compared
WHERE price_at_start > price_before
