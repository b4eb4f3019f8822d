SELECT offer_id, province, cspcid,
       CASE WHEN province IS NULL OR cspcid IS NULL OR date_from IS NULL OR date_to IS NULL THEN 'null_key'
            WHEN date_from > date_to THEN 'reversed'
            WHEN NOT EXISTS (FROM price_catalog c WHERE c.cspcid = o.cspcid) THEN 'unknown_item'
            WHEN NOT EXISTS (FROM price_catalog c WHERE c.cspcid = o.cspcid AND c.province = o.province)
                THEN 'other_province'
            ELSE 'out_of_range' END AS reason
FROM offers o
WHERE NOT EXISTS (
    FROM price_catalog c
    WHERE c.province = o.province AND c.cspcid = o.cspcid AND c.price_date BETWEEN o.date_from AND o.date_to)
