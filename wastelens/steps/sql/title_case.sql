SELECT id, array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(COLUMNS(
           ['retailer_type', 'food_type', 'food_detail']), ' ')], ' ')
FROM waste_raw
