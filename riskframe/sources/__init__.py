"""Readers and writers. A location is any path or URI supported by the cluster's Hadoop file systems."""
