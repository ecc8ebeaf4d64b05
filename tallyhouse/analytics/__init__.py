"""Reports on stock, demand and picking, computed from the ledger and the catalogue."""
