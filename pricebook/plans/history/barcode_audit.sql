WITH barcodes AS (
    SELECT pid, count(*) AS row_count, count(DISTINCT cspcid) AS item_count
    FROM price_history WHERE pid IS NOT NULL GROUP BY pid
), judged AS (
    SELECT *,
           list_sum([try_cast(reverse(pid)[n] AS INT) * if(n % 2 = 1, 1, 3) FOR n IN range(1, length(pid) + 1)])
               AS weighted_sum,
           CASE WHEN NOT regexp_full_match(pid, '[0-9]{1,14}') THEN 'malformed'
                WHEN weighted_sum % 10 <> 0 THEN 'bad_check'
                WHEN length(pid) IN (8, 12, 13, 14) THEN 'valid'
                ELSE 'lost_zeros' END AS status
    FROM barcodes
)
SELECT pid, status, row_count, item_count,
       if(status = 'malformed', 1, count(*) FILTER (status <> 'malformed') OVER (PARTITION BY ltrim(pid, '0')))
           AS spellings
FROM judged
