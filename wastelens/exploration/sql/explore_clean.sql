SELECT * FROM explored_items
