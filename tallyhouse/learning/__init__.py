"""Models fitted to warehouse data. Each is trained only on data from before its cutoff date."""
