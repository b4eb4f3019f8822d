WITH RECURSIVE barcodes AS (
    SELECT DISTINCT cspcid, pid FROM price_history WHERE cspcid IS NOT NULL AND regexp_full_match(pid, '[0-9]+')
), lives AS (
    SELECT cspcid, min(price_date) AS first_date, max(price_date) AS last_date
    FROM price_history WHERE cspcid IS NOT NULL GROUP BY cspcid
), holders AS (
    SELECT * FROM barcodes JOIN lives USING (cspcid)
), steps AS (
    SELECT DISTINCT ON (a.cspcid) a.cspcid, b.cspcid AS successor
    FROM holders a JOIN holders b ON b.pid = a.pid AND b.first_date > a.last_date
    ORDER BY b.first_date, b.cspcid
), walks(cspcid, reached, hops) AS (
    SELECT cspcid, cspcid, 0 FROM lives
    UNION ALL
    SELECT walks.cspcid, successor, hops + 1 FROM walks JOIN steps ON steps.cspcid = reached
)
SELECT cspcid, successor, arg_max(reached, hops) AS current_cspcid, max(hops) AS hops
FROM walks LEFT JOIN steps USING (cspcid)
GROUP BY ALL
