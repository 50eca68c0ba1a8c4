"""Aircraft-level reports based on transponder data."""
