"""Ingestion of text exports: headerless, unquoted UTF-8 files delimited by ``::``.

A ratings line is ``user::item::rating::epoch seconds`` and a catalog line is ``item::title::genres``. Malformed lines
never fail a load. Each line is either parsed into the typed table or quarantined unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, get, lit, size, when

from starfit.functions.text import parse_decimal, parse_integer, split_fields
from starfit.sources.snapshots import Snapshot, find_finished, publish_snapshot
from starfit.sources.tables import RATING_COLUMNS, is_valid_rating

FIELD_SEPARATOR = "::"
# Fast path: nearly every ratings line matches this pattern, which avoids validating its four fields separately.
_PLAIN_RATING_LINE_PATTERN = r"\A[0-9]++::[0-9]++::[0-9]++(?:\.[0-9]++)?::[0-9]++\z"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in a folder as ``file_name`` and ``raw_line``, including blank lines."""
    return (
        spark.read.schema("raw_line string")
        .text(folder)
        .select("_metadata.file_name", "raw_line")
    )


def parse_rating_lines(
    lines_df: DataFrame, separator: str = FIELD_SEPARATOR
) -> DataFrame:
    """Parse ``raw_line`` into the four rating columns, using null for malformed fields, and add ``is_valid``.

    A line is valid if it has exactly four fields and they form a valid rating.
    """

    def parse_field(name: str, raw_value: Column) -> Column:
        data_type, parser = (
            ("double", parse_decimal) if name == "rating" else ("long", parse_integer)
        )
        return when(col("_is_plain"), raw_value.try_cast(data_type)).otherwise(
            parser(raw_value)
        )

    is_plain = col("raw_line").rlike(_PLAIN_RATING_LINE_PATTERN) & lit(
        separator == FIELD_SEPARATOR
    )
    return (
        lines_df.withColumns(
            {"fields": split_fields(col("raw_line"), separator), "_is_plain": is_plain}
        )
        .withColumns(
            {
                name: parse_field(name, get("fields", index))
                for index, name in enumerate(RATING_COLUMNS)
            }
        )
        .withColumn(
            "is_valid", (size("fields") == len(RATING_COLUMNS)) & is_valid_rating()
        )
        .drop("fields", "_is_plain")
    )


def parse_movie_lines(
    lines_df: DataFrame, separator: str = FIELD_SEPARATOR
) -> DataFrame:
    """Add ``item_id``, the raw ``title`` and ``genres``, and ``is_valid`` (three fields and a parseable id)."""
    fields = {
        "item_id": parse_integer(get("fields", 0)),
        "title": get("fields", 1),
        "genres": get("fields", 2),
    }
    return (
        lines_df.withColumn("fields", split_fields(col("raw_line"), separator))
        .withColumns(fields)
        .withColumn("is_valid", expr("size(fields) = 3 AND item_id IS NOT NULL"))
        .drop("fields")
    )


def route_rating_lines(lines_df: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse lines and add an ``output`` column that routes each one to 'ratings' or 'quarantine'.

    Writing the result partitioned by ``output`` populates both tables in one pass and one commit. ``raw_line`` is
    null for valid lines unless ``keep_text`` is set.
    """
    raw_line_expr = (
        "raw_line" if keep_text else "IF(is_valid, NULL, raw_line) AS raw_line"
    )
    output_expr = "IF(is_valid, 'ratings', 'quarantine') AS output"
    return parse_rating_lines(lines_df).selectExpr(
        "file_name", raw_line_expr, *RATING_COLUMNS, output_expr
    )


def select_valid_ratings(routed_df: DataFrame) -> DataFrame:
    """Select the typed ratings from the stored output of :func:`route_rating_lines`."""
    return routed_df.where("output = 'ratings'").select("file_name", *RATING_COLUMNS)


def select_quarantined_lines(routed_df: DataFrame) -> DataFrame:
    """Select the invalid lines from the stored output of :func:`route_rating_lines`."""
    return routed_df.where("output = 'quarantine'").select("file_name", "raw_line")


def load_ratings(
    spark: SparkSession, source_dir: str, output_dir: str, keep_text: bool = False
) -> Snapshot:
    """Publish the routed ``lines`` of the ratings files in ``source_dir``, unless the same files are already loaded."""
    made_from = {"files": fingerprint(spark, source_dir), "keep_text": keep_text}
    if existing_snapshot := find_finished(spark, output_dir, made_from):
        return existing_snapshot
    routed_df = route_rating_lines(read_lines(spark, source_dir), keep_text)
    return publish_snapshot(
        spark,
        output_dir,
        {"lines": routed_df},
        {"made_from": made_from},
        partition_by={"lines": "output"},
    )


def load_movies(spark: SparkSession, source_dir: str, output_dir: str) -> Snapshot:
    """Publish ``movies`` and ``quarantine`` from the catalog files in ``source_dir``, unless they are already loaded.

    Items are deduplicated by keeping the minimum ``(title, genres)``, so the result does not depend on line order.
    ``n_lines`` is the number of valid lines for each item.
    """
    made_from = {"files": fingerprint(spark, source_dir)}
    if existing_snapshot := find_finished(spark, output_dir, made_from):
        return existing_snapshot
    parsed_df = parse_movie_lines(read_lines(spark, source_dir))
    movies_df = (
        parsed_df.where("is_valid")
        .groupBy("item_id")
        .agg(expr("min((title, genres)) AS listing"), count("*").alias("n_lines"))
        .select("item_id", "listing.*", "n_lines")
    )
    quarantine_df = parsed_df.where("NOT is_valid").select("file_name", "raw_line")
    return publish_snapshot(
        spark,
        output_dir,
        {"movies": movies_df, "quarantine": quarantine_df},
        {"made_from": made_from},
    )


def fingerprint(spark: SparkSession, folder: str) -> list[int | None]:
    """Return a fingerprint that changes when a file in ``folder`` is added, removed or rewritten. Reads metadata only."""
    files_df = spark.read.format("binaryFile").load(folder)
    return list(
        files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
