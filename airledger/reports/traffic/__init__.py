"""Airport, route and airborne traffic reports."""
