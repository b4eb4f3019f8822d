WITH candidates AS (
    SELECT * EXCLUDE (arrived_at, province) FROM price_updates WHERE province IN ('SK', 'SASK')
    UNION ALL BY NAME
    SELECT * EXCLUDE (history_id) FROM price_history
)
SELECT * FROM candidates
QUALIFY batch_id IS NOT NULL AND row_number() OVER (
    PARTITION BY price_date, cspcid, pid, description, size_id, deposit, wholesale, category, product_group,
                 supplier, sweetness, alcohol, multiple
    ORDER BY batch_id NULLS FIRST, row_no) = 1
