"""Read, write and publish data on any file system that Spark supports."""
