SELECT id, date_collected, label_date, no_days_untill_expire FROM cleaned_items
