WITH prices AS (
    SELECT DISTINCT ON (cspcid, pid, price_date) *
    FROM price_history WHERE cspcid IS NOT NULL AND pid IS NOT NULL AND wholesale > 0 ORDER BY history_id DESC
), steps AS (
    SELECT cspcid, pid, price_date, lag(price_date) OVER by_date AS previous_date,
           lag(wholesale) OVER by_date AS old_price, wholesale AS new_price
    FROM prices
    WINDOW by_date AS (PARTITION BY cspcid, pid ORDER BY price_date)
)
SELECT *, new_price::DOUBLE / old_price::DOUBLE AS ratio,
       rank() OVER (PARTITION BY price_date ORDER BY abs(new_price - old_price) DESC) AS move_rank
FROM steps
WHERE new_price <> old_price
