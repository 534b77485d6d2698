"""Transcript job: reads the cleaned CSV folders and writes one JSON document per student."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.cleaning import MASTER
from rollbook.jobs.stages import check_inputs, csv_dataset_path, read_datasets, writing
from rollbook.plans.transcripts import explode_transcript_terms, build_transcripts
from rollbook.sources import files


def documents_path(output_dir: str) -> str:
    """Return the path of the transcript documents, which are stored as JSON Lines."""
    return files.join(output_dir, "transcripts_json")


def run(spark: SparkSession, cleaned_dir: str, output_dir: str) -> DataFrame:
    """Write every student's transcript, then read the documents back and return the per-term results.

    Args:
        cleaned_dir: Output directory of the cleaning job.
        output_dir: Output directory for the ``transcripts_json`` folder, which is overwritten on each run.
    """
    check_inputs(
        spark,
        cleaned_dir,
        [csv_dataset_path(cleaned_dir, name) for name in ("students", MASTER)],
    )
    transcripts_df = build_transcripts(
        *read_datasets(spark, cleaned_dir, ["students", MASTER]).values()
    )
    path = documents_path(output_dir)
    with writing(spark, output_dir, [path]):
        transcripts_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return explode_transcript_terms(
        spark.read.schema(transcripts_df.schema).json(path, mode="FAILFAST")
    )
