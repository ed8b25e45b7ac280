"""Cursor pagination of documents with a member id, sorted by member id then path, both descending.

A page's cursor is the path of its last document. ``has_more`` only indicates that the page is full.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    sequence,
)

from caremill.operators.joins import lookup_join
from caremill.operators.ranking import offset_page, with_row_number

SORT_KEY = ("member_id", "doc_path")


def get_page_after(
    patients: DataFrame, cursor: str | None, page_size: int
) -> DataFrame:
    """Return the page of full documents after ``cursor``, or the first page if it is not found."""
    remaining = patients.dropna(subset="member_id")
    cursor_df = _select_sort_keys(patients, page_size).where(col("doc_path") == cursor)
    if cursor_row := cursor_df.first():
        # Compare against literals so the predicates are pushed down to the Parquet scan.
        member_id = col("member_id")
        doc_path = col("doc_path")
        is_after_cursor = (member_id < cursor_row.member_id) | (
            doc_path < cursor_row.doc_path
        )
        remaining = remaining.where(
            (member_id <= cursor_row.member_id) & is_after_cursor
        )
    page = offset_page(remaining, _descending_sort_order(), page_size)
    return _add_next_cursor(
        page.withColumn("position", col("position").cast("int")), [], page_size
    )


def paginate(patients: DataFrame, page_size: int) -> DataFrame:
    """Assign each document a ``page_number`` and a ``position`` within that page."""
    index = col("position") - 1
    pages = with_row_number(
        _select_sort_keys(patients, page_size), _descending_sort_order()
    ).select(
        "doc_path",
        "member_id",
        (call_function("div", index, lit(page_size)) + 1).alias("page_number"),
        (index % page_size + 1).cast("int").alias("position"),
    )
    return _add_next_cursor(pages, ["page_number"], page_size)


def get_requested_pages(
    patients: DataFrame, requests: DataFrame, page_size: int
) -> DataFrame:
    """Return the page after each request's cursor.

    Documents are assigned row numbers, so a page is an equi-join on the next ``page_size`` numbers.
    Each page is computed once, regardless of how many requests share its cursor.
    """
    numbered = with_row_number(
        _select_sort_keys(patients, page_size), _descending_sort_order()
    )
    numbered = numbered.withColumnRenamed("position", "number")
    offsets = lookup_join(requests, numbered, ["doc_path"]).select(
        "request_id", coalesce("number", lit(0)).alias("start")
    )
    page_positions = (
        offsets.select("start")
        .distinct()
        .withColumn("position", explode(sequence(lit(1), lit(page_size))))
        .withColumn("number", col("start") + col("position"))
    )
    pages = _add_next_cursor(
        page_positions.join(numbered, "number").drop("number"), ["start"], page_size
    )
    return lookup_join(offsets, pages, ["start"], "inner").drop("start")


def _select_sort_keys(patients: DataFrame, page_size: int) -> DataFrame:
    if page_size < 1:
        raise ValueError("A page must hold at least one document.")
    return patients.select("doc_path", "member_id").dropna(subset="member_id")


def _descending_sort_order() -> list[Column]:
    return [desc(name) for name in SORT_KEY]


def _add_next_cursor(
    pages: DataFrame, page_keys: list[str], page_size: int
) -> DataFrame:
    page_window = Window.partitionBy(*page_keys)
    return pages.withColumns(
        {
            "next_cursor": max_by("doc_path", "position").over(page_window),
            "has_more": count("*").over(page_window) == page_size,
        }
    )
