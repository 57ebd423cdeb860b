WITH RECURSIVE entries AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY retailer_detail, date_collected) AS haul, food_detail
    FROM processed_items
    WHERE retailer_detail IS NOT NULL AND date_collected IS NOT NULL AND food_detail IS NOT NULL
), frequent AS (
    SELECT *, count(*) OVER (PARTITION BY food_detail) AS hauls, max(haul) OVER () AS all_hauls
    FROM entries
    QUALIFY hauls >= 5 AND 200 * hauls >= all_hauls
), sets(haul, products, hauls, all_hauls, expected) AS (
    SELECT haul, [food_detail], hauls, all_hauls, hauls / all_hauls FROM frequent
    UNION ALL
    SELECT haul, list_append(products, food_detail), count(*) OVER (PARTITION BY products, food_detail) AS holding,
           s.all_hauls, expected * f.hauls / f.all_hauls
    FROM sets s JOIN frequent f USING (haul)
    WHERE food_detail > products[-1]
    QUALIFY holding >= 5 AND 200 * holding >= s.all_hauls
)
SELECT DISTINCT products, hauls, hauls / all_hauls AS support, hauls / all_hauls / expected AS lift
FROM sets
WHERE len(products) > 1
