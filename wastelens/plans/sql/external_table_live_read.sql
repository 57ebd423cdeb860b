SELECT date_collected, count(*) FILTER (NOT added) AS items_before, count(*) AS items_after
FROM (SELECT date_collected, false AS added FROM cleaned_items
      UNION ALL
      SELECT date_collected, true FROM cleaned_sheets)
GROUP BY date_collected
