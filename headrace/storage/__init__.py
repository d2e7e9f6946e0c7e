"""Files and scratch space on any Hadoop-compatible file system."""
