WITH prices AS (
    SELECT DISTINCT ON (lookup_id) lookup_id, price_date AS list_date, wholesale
    FROM lookups l
    LEFT JOIN price_history h
      ON h.cspcid = l.cspcid AND h.pid = l.pid AND wholesale IS NOT NULL AND price_date <= l.date_from
    ORDER BY price_date DESC, history_id DESC
), winners AS (
    SELECT DISTINCT ON (lookup_id) lookup_id, offer_id, price_diff AS savings
    FROM lookups l
    LEFT JOIN offers o
      ON o.province = l.province AND o.cspcid = l.cspcid AND l.date_from BETWEEN o.date_from AND o.date_to
    ORDER BY o.date_from DESC, o.date_to, o.price_diff DESC NULLS LAST, offer_id
)
SELECT * FROM prices JOIN winners USING (lookup_id)
