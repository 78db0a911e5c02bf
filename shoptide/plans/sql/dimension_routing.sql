SELECT sink_table, row_key, col, val FROM live_cells
