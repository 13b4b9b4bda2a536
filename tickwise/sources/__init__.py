"""Readers of the landed tables and message topics, and the message sinks."""
