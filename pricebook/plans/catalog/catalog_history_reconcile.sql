WITH catalog AS (
    SELECT DISTINCT ON (cspcid, pid) *
    FROM price_catalog WHERE cspcid IS NOT NULL AND pid IS NOT NULL ORDER BY catalog_id
), history AS (
    SELECT DISTINCT ON (cspcid, pid) *
    FROM price_history WHERE cspcid IS NOT NULL AND pid IS NOT NULL ORDER BY price_date DESC, history_id DESC
)
SELECT cspcid, pid, c.price_date AS catalog_date, c.wholesale AS catalog_price,
       h.price_date AS history_date, h.wholesale AS history_price,
       CASE WHEN h.history_id IS NULL THEN 'only_catalog'
            WHEN c.catalog_id IS NULL THEN 'only_history'
            WHEN c.price_date IS NULL OR c.price_date < h.price_date THEN 'catalog_behind'
            WHEN c.price_date > h.price_date THEN 'catalog_ahead'
            WHEN h.wholesale IS NOT NULL AND c.wholesale IS DISTINCT FROM h.wholesale THEN 'price_differs'
            ELSE 'agrees' END AS status
FROM catalog c FULL JOIN history h USING (cspcid, pid)
