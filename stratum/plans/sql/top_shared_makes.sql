SELECT * FROM market_share ORDER BY total_ev_registrations DESC, make ASC LIMIT 10
