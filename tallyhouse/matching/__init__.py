"""Entity resolution: find the customer ids that belong to the same person."""
