SELECT DISTINCT retailer_detail FROM explored_items
