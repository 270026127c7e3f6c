"""Box-office measures that can be computed at any grain and with any filters."""
