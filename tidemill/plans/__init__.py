"""Loads composed from sources, operators and sinks."""
