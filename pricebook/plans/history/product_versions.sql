WITH states AS (
    SELECT DISTINCT ON (cspcid, pid, price_date) *
    FROM price_history WHERE cspcid IS NOT NULL AND pid IS NOT NULL ORDER BY history_id DESC
), starts AS (
    SELECT * FROM states
    WINDOW by_date AS (PARTITION BY cspcid, pid ORDER BY price_date)
    QUALIFY row_number() OVER by_date = 1
         OR size_id IS DISTINCT FROM lag(size_id) OVER by_date
         OR deposit IS DISTINCT FROM lag(deposit) OVER by_date
         OR wholesale IS DISTINCT FROM lag(wholesale) OVER by_date
         OR multiple IS DISTINCT FROM lag(multiple) OVER by_date
)
SELECT cspcid, pid, (row_number() OVER by_start)::INT AS version_no, price_date AS valid_from,
       lead(price_date) OVER by_start - 1 AS valid_to, size_id, deposit, wholesale, multiple
FROM starts
WINDOW by_start AS (PARTITION BY cspcid, pid ORDER BY price_date)
