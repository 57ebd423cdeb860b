WITH pairs AS (
    SELECT trim(regexp_replace(lower(label_language), '[ \t\r\n\xA0]+', ' ', 'g'), ' ') AS wording,
           trim(regexp_replace(lower(label_type), '[ \t\r\n\xA0]+', ' ', 'g'), ' ') AS kind,
           count(*) AS items
    FROM waste_raw
    GROUP BY ALL
)
SELECT wording AS label_language, kind AS label_type,
       first(kind) OVER (PARTITION BY wording ORDER BY items DESC, kind) AS usual_type,
       items,
       100 * items / sum(items) OVER (PARTITION BY wording) AS percent
FROM pairs
WHERE wording <> '' AND kind <> ''
QUALIFY kind <> usual_type
