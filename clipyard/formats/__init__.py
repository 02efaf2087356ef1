"""Small byte-level helpers that Spark tasks apply to one file at a time."""
