WITH former AS (
    SELECT DISTINCT ON (cspcid, date_from, date_to) 'SK' AS province, *
    FROM legacy_offers
    WHERE cspcid IS NOT NULL AND date_from IS NOT NULL AND date_to IS NOT NULL
    ORDER BY legacy_id DESC
)
SELECT offer_id, province, cspcid, date_from, date_to,
       coalesce(o.new_price, wholesale) AS new_price, coalesce(o.price_diff, lto) AS price_diff,
       CASE WHEN offer_id IS NULL THEN 'inserted'
            WHEN o.new_price IS NULL AND wholesale IS NOT NULL THEN 'filled'
            WHEN o.price_diff IS NULL AND lto IS NOT NULL THEN 'filled'
            ELSE 'untouched' END AS action
FROM offers o FULL JOIN former USING (province, cspcid, date_from, date_to)
