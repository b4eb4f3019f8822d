WITH described AS (
    SELECT *, cspcid IS NULL OR pid IS NULL AS keyless,
           list_distinct(regexp_extract_all(lower(coalesce(description, '')), '[^ \t\r\n]+')) AS words
    FROM price_catalog
), pairs AS (
    SELECT k.catalog_id, p.catalog_id AS match_id, p.cspcid AS match_cspcid, p.pid AS match_pid,
           len(list_intersect(k.words, p.words)) / greatest(len(list_distinct(k.words || p.words)), 1) AS similarity
    FROM described k JOIN described p USING (supplier, size_id)
    WHERE k.keyless AND NOT p.keyless
)
SELECT k.catalog_id, match_id, match_cspcid, match_pid, similarity
FROM described k LEFT JOIN pairs ON pairs.catalog_id = k.catalog_id AND similarity >= 0.5
WHERE keyless
QUALIFY row_number() OVER (PARTITION BY k.catalog_id ORDER BY similarity DESC, match_id) = 1
