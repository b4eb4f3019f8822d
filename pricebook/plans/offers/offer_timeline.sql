WITH usable AS (
    SELECT * FROM offers WHERE province IS NOT NULL AND cspcid IS NOT NULL AND date_from <= date_to
), offer_days AS (
    SELECT *, date_from + unnest(range(date_to - date_from + 1))::INT AS day FROM usable
), winners AS (
    SELECT * FROM offer_days
    QUALIFY row_number() OVER (
        PARTITION BY province, cspcid, day
        ORDER BY date_from DESC, date_to, price_diff DESC NULLS LAST, offer_id) = 1
), stretches AS (
    SELECT *, day - (row_number() OVER (PARTITION BY offer_id ORDER BY day))::INT AS stretch FROM winners
)
SELECT province, cspcid, min(day) AS valid_from, max(day) AS valid_to, offer_id, price_diff
FROM stretches
GROUP BY province, cspcid, offer_id, price_diff, stretch
