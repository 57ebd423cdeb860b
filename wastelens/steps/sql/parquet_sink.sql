SELECT * FROM cleaned_items
