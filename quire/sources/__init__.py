"""Readers and writers. Paths can point to any file system that Spark can access."""
