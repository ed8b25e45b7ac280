"""Student jobs. They read class files from ``csv_path``, defaulting to the uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from caremill.plans.students import class_files, results
from caremill.scratch import new_folder_path
from caremill.sources.catalog import Dataset
from caremill.sources.csv_files import read_csv_lines, read_exported_lines
from caremill.sources.uploads import read_uploads


def _lines(spark: SparkSession, data_dir: str, csv_path: str | None) -> DataFrame:
    if csv_path:
        return read_csv_lines(spark, csv_path)
    folder = class_files.export_class_uploads(read_uploads(spark, data_dir))
    return read_exported_lines(spark, folder)


def students_passed_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Rebuild the table of students who passed, from well-formed lines only."""
    return results.load_passed_students(
        Dataset(spark, output), _lines(spark, data_dir, csv_path)
    )


def students_effort_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Write a text report with an effort score for each student who passed."""
    folder = output or new_folder_path(spark, "effort_report")
    return results.write_effort_report(_lines(spark, data_dir, csv_path), folder)


def students_dropped_lines(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """List the uploaded student lines dropped as malformed, so that senders can fix them."""
    uploads = class_files.filter_class_uploads(read_uploads(spark, data_dir, inbox))
    return class_files.get_dropped_lines(class_files.split_data_lines(uploads))
