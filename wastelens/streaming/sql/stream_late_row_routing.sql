SELECT collected_day AS date_collected,
       count(*) FILTER (delay <= 7) AS on_time_updates, count(*) FILTER (delay > 7) AS late_updates,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT update_id, collected_day, CAST(sent_at AS DATE) - collected_day AS delay
      FROM dated_updates
      WHERE NOT withdrawn AND collected_day IS NOT NULL)
GROUP BY collected_day
