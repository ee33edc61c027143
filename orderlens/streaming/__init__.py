"""Structured Streaming jobs over the order-line and invoice-document feeds.

Each job reads a landing folder as a file stream with a declared schema and
keeps its progress in a checkpoint folder, so it can be stopped at any time
and started again without losing or repeating rows. Jobs run with the
``availableNow`` trigger by default: process what has landed, then stop.
"""
