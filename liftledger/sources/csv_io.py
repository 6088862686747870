"""CSV exchange of the stored tables.

Format: a header row with the column names in table order, then one line per
row. Null is an empty field, an empty string is ``""``; fields holding the
separator, quotes or line breaks are quoted with inner quotes doubled; UTF-8.
Dates are ``YYYY-MM-DD``, timestamps ``YYYY-MM-DD HH:MM:SS``, booleans
``True`` / ``False``.

Each table is written by many tasks as a folder of part files, every part
with its own header row, so an export never funnels a table through one task.
Reading takes the columns by position against the table's fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftledger import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_NULL_MARKER = "\u0000"
DATE_FORMAT = "yyyy-MM-dd"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as True/False text; everything else is formatted by the writer."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, table: str) -> int:
    """Write ``df`` (in the table's column order) as header CSV under ``path``; returns rows written."""
    ordered = df.select(*schemas.columns(table))
    writer = _csv_ready(ordered).write.mode("overwrite")
    for k, v in _CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return ordered.count()


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read header CSV by column position against the table's schema.

    Any unparsable value fails the read (FAILFAST); a missing path is an error.
    Only campaigns have free text with line breaks; other files can be split into
    many tasks. Required columns are not checked here; the store checks them before
    writing.
    """
    reader = spark.read.schema(schemas.SCHEMAS[table]).option("mode", "FAILFAST") \
        .option("enforceSchema", "true").option("multiLine", table == "campaigns")
    for k, v in _CSV_OPTIONS.items():
        reader = reader.option(k, v)
    # An unquoted empty field is null and a quoted one ("") an empty string:
    # the parser tells them apart only when the null marker differs from "".
    return reader.option("nullValue", _NULL_MARKER).option("emptyValue", "").csv(path)
