"""CSV extracts for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from dealtally.functions.csv_text import split_records
from dealtally.sources.filesystem import Folder

# Split larger extracts so that each file fits in a spreadsheet or a single task's memory.
RECORDS_PER_FILE = 200_000


def write_csv_extract(rows: DataFrame, output: str, name: str) -> None:
    """Overwrite ``<output>/<name>`` with UTF-8 CSV, with a header per file and nulls as ``NULL``.

    Empty strings are written as empty fields, and leading and trailing whitespace is preserved.
    Only fields containing a comma, quote or line break are quoted. Raises :class:`ValueError` if
    the directory exists but is not a previously written extract.
    """
    path = f"{output}/{name}"
    registry = Folder(rows.sparkSession, f"{output}/_extracts")
    if name not in registry.names():
        if Folder(rows.sparkSession, path).exists():
            raise ValueError(
                f"{path} exists and is not an extract; choose another output folder"
            )
        registry.add_marker(name)
    rows.write.options(
        header=True,
        encoding="UTF-8",
        nullValue="NULL",
        emptyValue="",
        escape='"',
        # The writer quotes a first field that starts with the comment character (# by default).
        comment='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path, mode="overwrite")


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each data record in an extract into a ``line`` column."""
    files_df = spark.read.text(path, wholetext=True)
    records_df = files_df.select(
        posexplode(split_records(col("value"))).alias("position", "line")
    )
    return records_df.where(col("position") > 0).select("line")
