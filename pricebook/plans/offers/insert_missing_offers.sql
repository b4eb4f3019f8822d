SELECT * EXCLUDE (arrived_at)
FROM offer_updates ANTI JOIN offers USING (province, cspcid, date_from, date_to)
