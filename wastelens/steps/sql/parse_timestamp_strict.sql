SELECT id, date_collected, label_date FROM explored_items
