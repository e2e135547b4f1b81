"""DataFrame-to-DataFrame operators on sensor readings."""
