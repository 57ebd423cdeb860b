SELECT food_detail,
       count(*) FILTER (NOT afterwards) AS items_before,
       count(*) FILTER (afterwards) AS items_after,
       count(*) FILTER (afterwards AND no_days_untill_expire > 0) AS early_items_after
FROM (SELECT *, false AS afterwards FROM cleaned_items UNION ALL SELECT *, true FROM cleaned_merged)
WHERE food_detail IS NOT NULL
GROUP BY food_detail
