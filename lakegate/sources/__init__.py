"""Sources and sinks: declared-schema readers, file trees and snapshots."""

from lakegate.sources.tables import read_table, table_path
from lakegate.sources.snapshots import load_objects, load_snapshot, save_objects, save_snapshot
from lakegate.sources.tree import scan_objects

__all__ = ["read_table", "table_path", "save_snapshot", "load_snapshot", "save_objects", "load_objects", "scan_objects"]
