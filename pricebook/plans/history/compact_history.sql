SELECT max(history_id) AS history_id, * EXCLUDE (history_id), count(*) AS copies
FROM price_history
GROUP BY ALL
