"""Dataset-level metrics, such as model quality, stored in a DataFrame's schema metadata."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

_METADATA_KEY = "rollbook.figures"


def with_metrics(df: DataFrame, metrics: Mapping) -> DataFrame:
    """Attach metrics as metadata on the first column, which is also preserved in Parquet files."""
    return df.withMetadata(df.columns[0], {_METADATA_KEY: json.dumps(metrics)})


def figures_of(df: DataFrame) -> dict:
    """Return the metrics attached to a DataFrame, or an empty dict if there are none."""
    return json.loads(df.schema[0].metadata.get(_METADATA_KEY, "{}"))
