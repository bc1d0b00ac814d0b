"""Input table readers and atomic output writers."""
