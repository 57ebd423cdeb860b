UNPIVOT (
    SELECT count(DISTINCT COLUMNS(*))
    FROM (SELECT retailer_type, retailer_detail, food_type, food_detail, label_type, label_language,
                 label_explanation
          FROM explored_items)
) ON COLUMNS(*) INTO NAME column_name VALUE categories
