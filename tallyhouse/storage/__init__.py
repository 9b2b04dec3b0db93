"""Table locations and writers for any file system that Spark supports."""
