WITH usable AS (
    SELECT * FROM offers WHERE province IS NOT NULL AND cspcid IS NOT NULL AND date_from <= date_to
), offer_days AS (
    SELECT *, date_from + unnest(range(date_to - date_from + 1))::INT AS day FROM usable
), calendar AS (
    SELECT province, min(date_from) + unnest(range(max(date_from) - min(date_from) + 1))::INT AS day
    FROM usable
    GROUP BY province
)
SELECT province, day AS offer_day, count(offer_id) AS active_offers, count(DISTINCT cspcid) AS active_items,
       count(*) FILTER (date_from = day) AS starting, count(*) FILTER (date_to = day) AS ending
FROM calendar LEFT JOIN offer_days USING (province, day)
GROUP BY ALL
