WITH listings AS (
    SELECT *, dense_rank() OVER (ORDER BY price_date) AS list_no
    FROM (SELECT DISTINCT cspcid, pid, price_date FROM price_history WHERE cspcid IS NOT NULL AND pid IS NOT NULL)
), spells AS (
    SELECT cspcid, pid, min(price_date) AS first_date, max(price_date) AS last_date, count(*)::INT AS list_count
    FROM (SELECT *, list_no - row_number() OVER (PARTITION BY cspcid, pid ORDER BY list_no) AS spell FROM listings)
    GROUP BY cspcid, pid, spell
)
SELECT *, (SELECT min(price_date) FROM listings WHERE price_date > last_date) AS delisted_on
FROM spells
