SELECT * EXCLUDE (withdrawn) FROM winning_updates WHERE NOT withdrawn
