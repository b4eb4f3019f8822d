WITH batches AS (
    SELECT batch_id, count(*) AS row_count,
           list_sort(list((price_date, cspcid, pid, description, size_id, deposit, wholesale, category,
                           product_group, supplier, sweetness, alcohol, multiple, province))) AS content
    FROM price_updates
    GROUP BY batch_id
)
SELECT batch_id, min(batch_id) OVER (PARTITION BY content) AS original_batch_id, row_count
FROM batches
QUALIFY batch_id <> original_batch_id
