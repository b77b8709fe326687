SELECT * FROM semantic_make WHERE market_share_percentage >= 1
