WITH inserted_rows AS (
    SELECT * FROM offer_updates ANTI JOIN offers USING (province, cspcid, date_from, date_to)
    QUALIFY cspcid IS NULL OR date_from IS NULL OR date_to IS NULL
         OR batch_id = min(batch_id) OVER (PARTITION BY province, cspcid, date_from, date_to)
), updated_rows AS (
    SELECT u.batch_id
    FROM (FROM offers UNION ALL BY NAME FROM inserted_rows) t
    JOIN (SELECT DISTINCT batch_id, province, cspcid, date_from, date_to FROM offer_updates) u
    USING (province, cspcid, date_from, date_to)
    WHERE t.batch_id IS NULL OR t.batch_id < u.batch_id
)
SELECT batch_id, count(*) AS parsed,
       (SELECT count(*) FROM inserted_rows r WHERE r.batch_id = b.batch_id) AS inserted,
       (SELECT count(*) FROM updated_rows r WHERE r.batch_id = b.batch_id) AS updated
FROM offer_updates b
GROUP BY batch_id
