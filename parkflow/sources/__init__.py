"""Readers: the paged feed, the message log and the CSV history."""
