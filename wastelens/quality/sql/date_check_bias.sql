WITH counts AS (
    SELECT array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(food_type, ' ')], ' ')
               AS food_type,
           count(*) AS raw_items, count(*) FILTER (kept) AS kept_items
    FROM dated_items
    WHERE food_type IS NOT NULL
    GROUP BY 1
)
SELECT *,
       100 * (raw_items - kept_items) / raw_items AS removed_percent,
       100 * raw_items / sum(raw_items) OVER () AS raw_percent,
       100 * kept_items / nullif(sum(kept_items) OVER (), 0) AS kept_percent
FROM counts
