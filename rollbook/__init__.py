"""Student-performance analytics on Spark: from raw college records to reports and early warnings."""

from rollbook.operators.figures import figures_of
from rollbook.plans.records import Records
from rollbook.rules import Thresholds
from rollbook.sources.raw import RawTables

__all__ = ["RawTables", "Records", "Thresholds", "figures_of"]
