WITH detected AS (
    SELECT struct_pack(
        data_type := replace(replace(lower(typeof(first(COLUMNS(*)))), 'varchar', 'string'), 'integer', 'int'),
        filled_rows := count(COLUMNS(*)))
    FROM (SELECT * EXCLUDE (id, image_id, label_explanation) FROM cleaned_items)
)
SELECT column_name, figures.* FROM (UNPIVOT detected ON COLUMNS(*) INTO NAME column_name VALUE figures)
