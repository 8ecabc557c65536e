"""Table readers."""

from cohortspark.sources.tables import (
    assay_columns,
    assay_long,
    assay_schema,
    read_assay_wide,
    read_table,
    table_path,
)

__all__ = [
    "assay_columns",
    "assay_long",
    "assay_schema",
    "read_assay_wide",
    "read_table",
    "table_path",
]
