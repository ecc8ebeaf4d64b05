SELECT * FROM stock_days
