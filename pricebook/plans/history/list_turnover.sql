WITH listings AS (
    SELECT *, dense_rank() OVER (ORDER BY price_date) AS list_no
    FROM (SELECT DISTINCT cspcid, pid, price_date FROM price_history WHERE cspcid IS NOT NULL AND pid IS NOT NULL)
), flagged AS (
    SELECT *,
           list_no = min(list_no) OVER (PARTITION BY cspcid, pid) AS is_first,
           (cspcid, pid, list_no - 1) IN (SELECT (cspcid, pid, list_no) FROM listings) AS was_listed,
           (cspcid, pid, list_no + 1) IN (SELECT (cspcid, pid, list_no) FROM listings) AS stays_listed
    FROM listings
)
SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS previous_date, count(*) AS listed,
       count(*) FILTER (is_first) AS first_listed, count(*) FILTER (was_listed) AS kept,
       count(*) FILTER (NOT is_first AND NOT was_listed) AS returned,
       lag(count(*) FILTER (NOT stays_listed), 1, 0) OVER (ORDER BY price_date) AS dropped
FROM flagged
GROUP BY price_date
