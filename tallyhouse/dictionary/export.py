"""Export the data dictionary as a single CSV file compatible with spreadsheets and standard CSV readers."""

from __future__ import annotations

import shutil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, replace, when

from tallyhouse import storage
from tallyhouse.dictionary.columns import flatten_columns
from tallyhouse.schemas import STRING, build_schema
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.catalog import filter_by_database

# Maps DataFrame column names to CSV headers.
CSV_HEADERS = {
    "table_name": "Table",
    "column_name": "Column Name",
    "column_type": "Column Type",
    "comment": "Comment",
}
_LINE_END = "\r\n"


def export_dictionary(catalog: DataFrame, database: str, output: str) -> DataFrame:
    """Write a database's data dictionary to ``output``, overwriting any existing file, and return its rows."""
    dictionary = flatten_columns(filter_by_database(catalog, database))
    write_csv(dictionary, output)
    return dictionary


def write_csv(dictionary: DataFrame, output: str) -> str:
    """Sort and format rows on the executors, then stream the part files, in order, into a single CSV file.

    Returns the scratch folder containing the part files. They hold the same rows but, unlike the merged file,
    can be read in parallel.
    """
    spark = dictionary.sparkSession
    parts_dir = create_scratch_folder(spark, "dictionary")
    lines = dictionary.orderBy("table_name", "ordinal").select(
        concat_ws(",", *map(_format_csv_field, CSV_HEADERS))
    )
    lines.write.text(parts_dir, compression="none", lineSep=_LINE_END)

    filesystem, _ = storage.resolve_filesystem(parts_dir)
    part_files = [
        info
        for info in storage.list_folder(parts_dir)
        if info.base_name.startswith("part-")
    ]
    with storage.write_atomically(storage.qualify_location(spark, output)) as csv_file:
        csv_file.write((",".join(CSV_HEADERS.values()) + _LINE_END).encode())
        for info in sorted(
            part_files, key=lambda info: int(info.base_name.split("-")[1])
        ):
            with filesystem.open_input_stream(info.path) as part_file:
                shutil.copyfileobj(part_file, csv_file)
    return parts_dir


def read_csv(spark: SparkSession, location: str, header: bool = True) -> DataFrame:
    """Read an exported data dictionary. Pass ``header=False`` to read its part files, which have no header."""
    reader = spark.read.schema(build_schema(**dict.fromkeys(CSV_HEADERS, STRING)))
    options = {"header": header, "multiLine": True, "escape": '"', "lineSep": _LINE_END}
    return reader.options(**options).csv(storage.literal_pattern(location)).fillna("")


def _format_csv_field(name: str) -> Column:
    """Format a field with minimal RFC 4180 quoting. Spark's CSV writer adds extra quotes and rewrites line breaks."""
    value = col(name)
    quoted_value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike('[",\r\n]'), quoted_value).otherwise(value)
