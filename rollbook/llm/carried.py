"""Passes input columns through an operator without name collisions."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PassthroughColumns:
    """Temporary collision-free aliases for a table's columns, excluding those replaced by the operator's outputs.

    Attributes:
        names: The temporary aliases.
        hidden: Select expressions that rename the columns to their aliases.
        restored: Select expressions that restore the original column names.
    """

    def __init__(self, table: DataFrame, replaced_cols: Collection[str] = ()):
        original_names = [
            name for name in table.columns if name.lower() not in replaced_cols
        ]
        self.names = [f"carried_{index}" for index in range(len(original_names))]
        self.hidden = [
            F.col(f"`{name.replace('`', '``')}`").alias(alias)
            for name, alias in zip(original_names, self.names)
        ]
        self.restored = [
            F.col(alias).alias(name) for name, alias in zip(original_names, self.names)
        ]
