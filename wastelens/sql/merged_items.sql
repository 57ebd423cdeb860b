-- The raw table after all updates.
SELECT * FROM waste_raw r WHERE NOT EXISTS (SELECT 1 FROM winning_updates w WHERE w.id = r.id)
UNION ALL
SELECT * EXCLUDE (update_id, sent_at, withdrawn) FROM winning_updates WHERE NOT withdrawn
