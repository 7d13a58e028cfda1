"""Source tables: declared schemas, current-row merges, deliveries, extracts and rate feeds."""

from tieout.sources.current import current_rows, merge, merge_append, merge_snapshot, pick_per_key
from tieout.sources.sourceset import SourceSet
from tieout.sources.tables import SOURCE_TABLES, SPECS, TableSpec, read_table

__all__ = [
    "SOURCE_TABLES",
    "SPECS",
    "SourceSet",
    "TableSpec",
    "current_rows",
    "merge",
    "merge_append",
    "merge_snapshot",
    "pick_per_key",
    "read_table",
]
