SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(earlier) AS window_start,
       count(*) AS updates, count(*) FILTER (NOT kept) AS removed,
       count(*) FILTER (kept AND (collected_day IS NULL OR label_day IS NULL)) AS unreadable,
       10 * removed > updates AS alert
FROM (SELECT DISTINCT *, unnest([0, 15, 30, 45]) AS earlier FROM dated_updates WHERE NOT withdrawn)
GROUP BY window_start
