SELECT * EXCLUDE (id, image_id, label_explanation) FROM cleaned_items
