"""Readers and writers for the order feed, the invoice feed and the manifest."""
