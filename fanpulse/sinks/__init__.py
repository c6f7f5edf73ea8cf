"""Writers for staged extracts, reports, exports and tables."""

from fanpulse.sinks.files import (
    export_json_lines,
    write_partitioned_csv,
    write_report_csv,
    write_table,
)

__all__ = ["export_json_lines", "write_partitioned_csv", "write_report_csv", "write_table"]
