SELECT date_collected,
       bool_or(coalesce(id IN (SELECT id FROM winning_updates), false)) AS touched,
       count(*) FILTER (NOT afterwards) AS items_before,
       count(*) FILTER (afterwards) AS items_after,
       sum(approximate_dollar_value) FILTER (afterwards AND isfinite(approximate_dollar_value)) AS value_after
FROM (SELECT *, false AS afterwards FROM cleaned_items UNION ALL SELECT *, true FROM cleaned_merged)
GROUP BY date_collected
