-- The rows of {source} after cleaning, with no column dropped.
SELECT id, image_id,
       collected_day AS date_collected,
       titled[1] AS retailer_type, retailer_detail,
       titled[2] AS food_type, titled[3] AS food_detail,
       label_type, label_language,
       label_day AS label_date,
       approximate_dollar_value, collection_lat, collection_long, label_explanation,
       CAST(label_day - collected_day AS INTEGER) AS no_days_untill_expire
FROM (
    SELECT *,
           [array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(text, ' ')], ' ')
            FOR text IN [retailer_type, food_type, food_detail]] AS titled
    FROM {source}
    WHERE kept
)
