-- The processed items with a usable position, and their map cells.
SELECT *,
       CAST(floor(collection_lat * 1000) AS INTEGER) AS cell_lat,
       CAST(floor(collection_long * 1000) AS INTEGER) AS cell_long
FROM processed_items
WHERE collection_lat BETWEEN -90 AND 90 AND collection_long BETWEEN -180 AND 180
  AND NOT (collection_lat = 0 AND collection_long = 0)
