"""Data sources and sinks: landing files, input tables, the store and scratch space."""
