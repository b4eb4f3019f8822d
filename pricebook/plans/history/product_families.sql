WITH RECURSIVE barcodes AS (
    SELECT DISTINCT cspcid, pid FROM price_history WHERE cspcid IS NOT NULL AND regexp_full_match(pid, '[0-9]+')
), links AS (
    SELECT DISTINCT a.cspcid AS item, b.cspcid AS other FROM barcodes a JOIN barcodes b USING (pid)
), reachable(cspcid, item) AS (
    SELECT cspcid, cspcid FROM price_history WHERE cspcid IS NOT NULL
    UNION
    SELECT cspcid, other FROM reachable JOIN links USING (item)
), members AS (
    SELECT cspcid, min(item) AS family_id FROM reachable GROUP BY cspcid
), families AS (
    SELECT family_id, count(DISTINCT cspcid) AS item_count, count(DISTINCT pid) AS barcode_count
    FROM members LEFT JOIN barcodes USING (cspcid)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
