"""Writers for results and tables."""

from wxframe.sinks.files import (
    write_key_totals,
    write_partitioned_table,
    write_single_csv,
    write_text_lines,
    write_yearly_csv,
)

__all__ = [
    "write_key_totals", "write_partitioned_table", "write_single_csv",
    "write_text_lines", "write_yearly_csv",
]
