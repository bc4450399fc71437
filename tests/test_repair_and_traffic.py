"""Loans recovered from rejected lines, and loans counted by the hour of posting as files land."""

from __future__ import annotations

import csv
import io
from lineworks.operators.repair import ends_inside_quotes


def test_open_quotes():
    for line, inside in [("", False), ('a,"b', True), ('a,"b""', True), ('a,"b"', False), ('a"b,c', False), ('"a,""', True), ('"a"x"y,"', True)]:
        assert ends_inside_quotes(line) == inside, line
    for line, inside in [("", True), ("b,c", True), ('b",c', False), ('""b', True), ('"', False), ('b","c', True)]:
        assert ends_inside_quotes(line, True) == inside, line


# Lines made up for this test; what each should become stands beside it.
BROKEN = [
    "header",
    '1,,,,"broken', ',text",5,6,funded',  # one loan of two lines; the older layout puts its amounts first
    "2,,,,7,8,expired",  # the older layout
    "3,,,,,9,10,funded",  # well formed
    '4,,,,"never closed', "5,,,,,1,2,funded", 'end",5,6,funded',  # a well-formed line between
    '6,,,"a', "", 'b",,"7",8,funded', "junk",  # three lines, a blank one among them
    '7,,"a', '8,,,"b",1,2,funded',  # joined they are no record, so the second is repaired alone
]
