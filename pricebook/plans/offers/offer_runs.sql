WITH usable AS (
    SELECT * FROM offers WHERE province IS NOT NULL AND cspcid IS NOT NULL AND date_from <= date_to
), offer_days AS (
    SELECT *, date_from + unnest(range(date_to - date_from + 1))::INT AS day FROM usable
), stretches AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY province, cspcid ORDER BY day))::INT AS stretch
    FROM offer_days
)
SELECT province, cspcid, min(day) AS run_from, max(day) AS run_to, count(DISTINCT day)::INT AS day_count,
       count(DISTINCT offer_id) AS offer_count, max(price_diff) AS max_savings
FROM stretches
GROUP BY province, cspcid, stretch
