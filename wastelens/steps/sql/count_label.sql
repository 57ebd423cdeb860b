SELECT label_type,
       format('{} ({}%)', count(*), CAST(round_even(count(*) / sum(count(*)) OVER () * 100, 0) AS INTEGER))
           AS bar_label
FROM explored_items
WHERE label_type IS NOT NULL
GROUP BY label_type
