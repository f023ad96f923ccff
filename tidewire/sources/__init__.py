"""Readers for the feed's tables and topics, and writers for its outputs."""
