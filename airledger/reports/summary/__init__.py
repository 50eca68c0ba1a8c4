"""The four summary metrics, individually and broken down by load, time and fleet."""
