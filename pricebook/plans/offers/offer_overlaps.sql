WITH usable AS (
    SELECT * FROM offers WHERE province IS NOT NULL AND cspcid IS NOT NULL AND date_from <= date_to
)
SELECT a.offer_id, province, cspcid, a.date_from, a.date_to, count(*) AS overlap_count,
       count(*) FILTER (a.price_diff IS DISTINCT FROM b.price_diff) AS conflict_count
FROM usable a JOIN usable b USING (province, cspcid)
WHERE a.offer_id <> b.offer_id AND a.date_from <= b.date_to AND b.date_from <= a.date_to
GROUP BY ALL
