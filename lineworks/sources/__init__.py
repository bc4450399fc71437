"""Sources: export files and the line tables that hold them."""
from lineworks.sources.tables import all_lines, data_lines, strip_final_cr

__all__ = [
    "all_lines",
    "data_lines",
    "strip_final_cr",
]
