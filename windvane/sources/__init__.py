"""Readers and writers: stored tables, topic folders, the provider lookup."""
