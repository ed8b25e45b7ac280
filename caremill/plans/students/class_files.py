"""Parse student class files. The format has no quoting, so lines are split on every comma."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnull,
    lower,
    size,
    split,
    when,
)

from caremill.functions.parsing import parse_integer
from caremill.functions.text import strip
from caremill.scratch import new_work_folder
from caremill.sources.csv_files import export_csv_folder
from caremill.sources.lines import explode_numbered_lines
from caremill.sources.uploads import is_csv, is_kind

# The fields of a class file, in order.
FIELDS = """
    school sex age address famsize Pstatus Medu Fedu Mjob Fjob reason guardian traveltime studytime
    failures schoolsup famsup paid activities nursery higher internet romantic famrel freetime goout
    Dalc Walc health absences passed
""".split()
INTEGER_FIELDS = ("age", "studytime", "failures")


def filter_class_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.where(is_kind("students") & is_csv())


def export_class_uploads(uploads: DataFrame) -> str:
    """Export the class files in ``uploads`` to a scratch folder as CSV and return its path."""
    folder = new_work_folder(uploads.sparkSession)
    export_csv_folder(filter_class_uploads(uploads), folder, FIELDS)
    return folder


def split_data_lines(uploads: DataFrame) -> DataFrame:
    """Explode uploads into ``line`` and ``line_number`` rows, skipping the header."""
    return explode_numbered_lines(uploads).where("line_number > 1")


def get_field(name: str) -> Column:
    """Return the raw value of a field in a parsed line, or null if the line is too short."""
    return get("fields", FIELDS.index(name))


def parse_leniently(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the integer columns and ``passed``. Unparseable values become null."""
    integer_cols = {
        name: parse_integer(strip(get_field(name))) for name in INTEGER_FIELDS
    }
    # Explode a single-element array so that downstream filters do not each re-evaluate the split.
    split_df = lines.withColumn("fields", explode(array(split("line", ","))))
    return split_df.withColumns(
        {**integer_cols, "passed": lower(strip(get_field("passed")))}
    )


def drop_reason() -> Column:
    """Return the reason strict parsing drops a line, or null if the line is valid."""
    reason = when(size("fields") < len(FIELDS), "too few fields")
    for name in INTEGER_FIELDS:
        reason = reason.when(isnull(name), f"{name} is not an integer")
    return reason


def parse_strictly(lines: DataFrame) -> DataFrame:
    """Parse lines, dropping those with too few fields or an invalid integer."""
    return parse_leniently(lines).where(drop_reason().isNull())


def get_dropped_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that strict parsing drops, with the reason in ``problem``."""
    parsed_df = parse_leniently(lines.where(col("line") != ""))
    validated_df = parsed_df.select(
        "file_id", "line_number", drop_reason().alias("problem"), "line"
    )
    return validated_df.dropna(subset="problem")
