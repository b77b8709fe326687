SELECT * FROM market_share WHERE market_share_pct > 1
