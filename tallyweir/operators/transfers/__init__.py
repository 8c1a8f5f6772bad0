"""Detection and matching of the two legs of transfers between an owner's own accounts."""
