-- Candidates are counted exactly in a second pass, so the result has no error.
SELECT food_detail, count(*) AS approx_items, CAST(sum(count(*)) OVER () AS BIGINT) AS total_items
FROM processed_items
WHERE food_detail IS NOT NULL
GROUP BY food_detail
QUALIFY 200 * approx_items >= total_items
