WITH RECURSIVE dense AS (
    SELECT cell_lat, cell_long, count(*) AS items FROM located_items GROUP BY ALL HAVING count(*) >= 10
), reach(cell_lat, cell_long, items, to_lat, to_long, to_items) AS (
    SELECT *, * FROM dense
    UNION
    SELECT r.cell_lat, r.cell_long, r.items, d.*
    FROM reach r JOIN dense d ON abs(d.cell_lat - r.to_lat) <= 1 AND abs(d.cell_long - r.to_long) <= 1
)
SELECT cell_lat, cell_long, items,
       min(to_lat) AS hotspot_lat, first(to_long ORDER BY to_lat, to_long) AS hotspot_long,
       count(*) AS hotspot_cells, CAST(sum(to_items) AS BIGINT) AS hotspot_items
FROM reach
GROUP BY cell_lat, cell_long, items
