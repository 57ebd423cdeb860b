SELECT food_type AS value, count(id) AS id_count, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () * 100 AS "percent",
       format('{} ({}%)', row_count, CAST(round_even("percent", 0) AS INTEGER)) AS bar_label,
       row_number() OVER (ORDER BY count(*) DESC, food_type) AS position
FROM explored_items
WHERE food_type IS NOT NULL
GROUP BY food_type
