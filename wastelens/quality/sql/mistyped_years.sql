WITH daily AS (
    SELECT date_collected, count(*) AS items FROM cleaned_items WHERE date_collected IS NOT NULL GROUP BY ALL
)
SELECT d.date_collected, d.items, o.date_collected AS likely_day, o.items AS likely_day_items
FROM daily d
JOIN daily o ON strftime(d.date_collected, '%m-%d') = strftime(o.date_collected, '%m-%d') AND o.items >= 20 * d.items
QUALIFY row_number() OVER (PARTITION BY d.date_collected ORDER BY o.items DESC, o.date_collected DESC) = 1
