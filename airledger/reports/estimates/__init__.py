"""Approximate reports computed from bounded-size sketches, each with a documented error bound."""
