"""DataFrame transformations that define the trip tables and reports."""
