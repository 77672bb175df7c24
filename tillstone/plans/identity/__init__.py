"""Identity resolution: find customer ids that belong to the same person or household."""
