"""Resumable end-to-end pipeline that runs the cleaning, reporting and review jobs."""

import json
import logging
from dataclasses import asdict
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import cleaning, reporting, review
from rollbook.jobs.stages import check_inputs, is_unfinished
from rollbook.rules import DEFAULT_THRESHOLDS, Thresholds
from rollbook.sources import files

_LOG = logging.getLogger(__name__)

# Records a stage's settings and the fingerprints of its inputs and outputs.
_STAGE_MANIFEST_FILE = "_receipt.json"


def run(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    multiline: bool = True,
    compressed: bool = False,
) -> DataFrame:
    """Run all three stages on a raw CSV dataset and return the findings.

    Cleaning or reporting is skipped if it already completed and its inputs, settings and outputs are
    unchanged. A restart therefore resumes at the interrupted stage, and changing thresholds does not rerun cleaning.

    Args:
        output_dir: Parent directory of the ``cleaned``, ``reports`` and ``review`` outputs.
        compressed: Whether the cleaned tables are written with gzip. Reports and review are always plain text.
    """
    cleaned_dir = files.join(output_dir, "cleaned")
    reports_dir = files.join(output_dir, "reports")
    _run_stage(
        spark,
        cleaning,
        raw_dir,
        cleaned_dir,
        multiline=multiline,
        compressed=compressed,
    )
    _run_stage(spark, reporting, cleaned_dir, reports_dir, thresholds=thresholds)
    return review.run(spark, reports_dir, files.join(output_dir, "review")).findings


def _run_stage(
    spark: SparkSession, job: ModuleType, input_dir: str, output_dir: str, **settings
) -> None:
    check_inputs(spark, input_dir, job.input_paths(input_dir))
    input_fingerprint = files.compute_fingerprint(spark, job.input_paths(input_dir))

    def build_manifest() -> str:
        output_fingerprint = files.compute_fingerprint(
            spark, job.output_paths(output_dir)
        )
        return json.dumps(
            {
                "inputs": input_fingerprint,
                "settings": settings,
                "outputs": output_fingerprint,
            },
            default=_normalize_thresholds,
        )

    manifest_path = files.join(output_dir, _STAGE_MANIFEST_FILE)
    if files.read_text(spark, manifest_path) == build_manifest() and not is_unfinished(
        spark, output_dir
    ):
        _LOG.info("%s is up to date", output_dir)
        return
    job.run(spark, input_dir, output_dir, **settings)
    files.write_text(spark, manifest_path, build_manifest())


def _normalize_thresholds(thresholds: Thresholds) -> dict[str, float]:
    """Convert thresholds to floats so that 85 and 85.0 serialize identically in the manifest."""
    return {name: float(value) for name, value in asdict(thresholds).items()}
