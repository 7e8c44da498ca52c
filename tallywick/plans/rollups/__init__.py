"""Build, merge, repair and expire the ledger and the two daily rollups."""
