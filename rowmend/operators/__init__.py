"""DataFrame-to-DataFrame transformations that do not reference table names or publish data."""
