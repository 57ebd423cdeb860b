SELECT * FROM landed_items
