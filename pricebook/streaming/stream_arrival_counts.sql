WITH arrivals AS (
    SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day FROM price_updates
)
SELECT arrival_day, province, count(*) AS row_count,
       count(*) FILTER (cspcid IS NULL OR pid IS NULL) AS keyless_rows,
       count(*) FILTER (wholesale IS NULL) AS unpriced_rows,
       count(*) FILTER (price_date < arrival_day - 31) AS outdated_rows,
       min(price_date) AS oldest_list, max(price_date) AS newest_list
FROM arrivals
GROUP BY ALL
