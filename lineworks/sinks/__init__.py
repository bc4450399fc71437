"""Sinks: sharded text files and catalog tables."""
from lineworks.sinks.text import write_text

__all__ = [ "write_text"]
