-- The processed raw items, with short names for the two figures that most reports use.
SELECT *,
       no_days_untill_expire AS days_left,
       CASE WHEN isfinite(approximate_dollar_value) THEN approximate_dollar_value END AS price
FROM cleaned_items
