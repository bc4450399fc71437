"""Continuous loads and counts of files as they land."""

from lineworks.streaming.funding import stream_money_raised

__all__ = [ "stream_money_raised"]
