SELECT * FROM movements_history
