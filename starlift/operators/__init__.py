"""Generic DataFrame operators with no cinema-specific logic."""
