-- uses: stock_positions_store_units
SELECT * FROM stock_positions_store_units
