"""Models trained on ledger, catalogue and feed data."""
