"""Spark jobs for distributor sales reconciliation and incentive-programme KPIs.

See :mod:`shelftally.jobs` for the jobs. The helpers exported here work on any workbook or
DataFrame.
"""

from shelftally.functions.cells import apply_types
from shelftally.functions.headers import normalize_column_names
from shelftally.plans.workbooks.sheets import read_sheets
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import build_session
from shelftally.sinks.tables import publish_tables
from shelftally.sinks.workbooks import export_tables

__all__ = [
    "STANDARD_RULES",
    "Rules",
    "apply_types",
    "build_session",
    "export_tables",
    "normalize_column_names",
    "publish_tables",
    "read_sheets",
]
