"""Models trained on ledger data and owners' review labels."""
