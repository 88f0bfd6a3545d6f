"""Data collection upstream of the price table: the portal catalog, landing folders and delivered files."""
