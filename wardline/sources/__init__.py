"""Reading inputs and writing the layer tables."""

from wardline.sources.layout import Layout, workspace_root
from wardline.sources.tables import read_admission_extract, read_envelope, read_run_log, read_table

__all__ = [
    "Layout",
    "read_admission_extract",
    "read_envelope",
    "read_run_log",
    "read_table",
    "workspace_root",
]
