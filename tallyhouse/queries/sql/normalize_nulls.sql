SELECT * FROM movement_cells
