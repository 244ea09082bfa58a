"""Readers and writers for the feed, the message log and the counter table."""
