"""Readers: the stored tables, the yearly text files and the line parsers."""

from wxframe.sources.parsing import (
    parse_key_counts,
    parse_measurement_rows,
    parse_observations,
)
from wxframe.sources.tables import read_table
from wxframe.sources.yearly_files import (
    current_deliveries,
    scan_lines,
    scan_year_files,
    year_lines,
)

__all__ = [
    "current_deliveries", "parse_key_counts", "parse_measurement_rows",
    "parse_observations", "read_table", "scan_lines", "scan_year_files", "year_lines",
]
