SELECT no_days_untill_expire, count(*) AS items,
       100 * sum(count(*)) OVER (ORDER BY no_days_untill_expire) / sum(count(*)) OVER () AS cumulative_percent
FROM processed_items
WHERE no_days_untill_expire IS NOT NULL
GROUP BY no_days_untill_expire
