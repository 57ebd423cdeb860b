WITH RECURSIVE names AS (
    SELECT trim(regexp_replace(lower(retailer_detail), '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' ') AS name,
           count(*) AS row_count
    FROM waste_raw
    WHERE name <> ''
    GROUP BY name
), gaps AS (
    -- Two names are one edit apart if they agree on both sides of a gap of no or one character.
    SELECT name, left(name, cut) AS head, substr(name, cut + 1 + width) AS tail
    FROM (SELECT name, unnest(range(length(name) + 1)) AS cut FROM names WHERE length(name) >= 8),
         (VALUES (0), (1)) AS widths(width)
), links AS (
    SELECT DISTINCT a.name, b.name AS neighbour FROM gaps a JOIN gaps b USING (head, tail)
), reach(origin, name) AS (
    SELECT name, name FROM names
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (name)
)
SELECT origin AS folded_name, max(row_count) FILTER (name = origin) AS row_count,
       first(name ORDER BY row_count DESC, name) AS cluster_name,
       count(*) AS cluster_names, CAST(sum(row_count) AS BIGINT) AS cluster_rows
FROM reach JOIN names USING (name)
GROUP BY origin
