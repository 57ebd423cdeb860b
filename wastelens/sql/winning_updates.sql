-- The latest update of every id.
SELECT * FROM waste_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, update_id DESC) = 1
