WITH named AS (
    SELECT id, retailer_detail, collection_lat AS lat, collection_long AS long,
           trim(regexp_replace(lower(retailer_detail), '[ \t\r\n\xA0]+', ' ', 'g'), ' ') AS retailer
    FROM waste_raw
), cells AS (
    SELECT retailer, (floor(lat * 1000) + 0.5) / 1000 AS usual_lat, (floor(long * 1000) + 0.5) / 1000 AS usual_long,
           count(*) AS items
    FROM named
    WHERE retailer <> '' AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND NOT (lat = 0 AND long = 0)
    GROUP BY ALL
), usual AS (
    SELECT * FROM cells
    WHERE items >= 3
    QUALIFY row_number() OVER (PARTITION BY retailer ORDER BY items DESC, usual_lat, usual_long) = 1
), judged AS (
    SELECT *,
           CASE WHEN (isfinite(lat) AND isfinite(long)) IS NOT TRUE THEN 'missing'
                WHEN lat = 0 AND long = 0 THEN 'no_fix'
                WHEN usual_lat IS NULL OR greatest(abs(lat - usual_lat), abs(long - usual_long)) <= 0.05 THEN NULL
                WHEN greatest(abs(long - usual_lat), abs(lat - usual_long)) <= 0.05 THEN 'swapped'
                WHEN greatest(abs(lat - usual_lat), abs(long + usual_long)) <= 0.05 THEN 'lost_sign'
                ELSE 'far_away' END AS problem
    FROM named LEFT JOIN usual USING (retailer)
)
SELECT id, retailer_detail, lat AS collection_lat, long AS collection_long, problem,
       CASE problem WHEN 'swapped' THEN long WHEN 'lost_sign' THEN lat WHEN 'far_away' THEN NULL
            ELSE usual_lat END AS repaired_lat,
       CASE problem WHEN 'swapped' THEN lat WHEN 'lost_sign' THEN -long WHEN 'far_away' THEN NULL
            ELSE usual_long END AS repaired_long
FROM judged
WHERE problem IS NOT NULL
