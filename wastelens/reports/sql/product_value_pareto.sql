WITH losses AS (
    SELECT food_detail, CAST(sum(round(price * 100)) AS BIGINT) AS cents
    FROM processed_items
    WHERE food_detail IS NOT NULL AND price BETWEEN 0.01 AND 1000000
    GROUP BY food_detail
)
SELECT food_detail, cents, row_number() OVER ranking AS position,
       100 * sum(cents) OVER ranking / sum(cents) OVER () AS cumulative_percent,
       5 * (sum(cents) OVER ranking - cents) < 4 * sum(cents) OVER () AS in_top_80
FROM losses
WINDOW ranking AS (ORDER BY cents DESC, food_detail)
