SELECT id, date_collected, label_date FROM stripped_items
