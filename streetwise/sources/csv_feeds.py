"""Address and rename feeds as headed CSV files, read and written without loss.

Null is an unquoted empty field and empty text a quoted one; quotes inside text are doubled.
Outer spaces are part of a value, and text may hold commas, backslashes and line breaks.
Because of the line breaks a file is read by one task: split large feeds into several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetwise import schemas
from streetwise.session import stage

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = _DIALECT | {"nullValue": "", "emptyValue": '""'}
# The reader gives an unquoted empty field this null value, which no text holds, and a quoted one the empty value.
READ_OPTIONS = _DIALECT | {"nullValue": "\x00null\x00", "emptyValue": "", "multiLine": "true"}

ADDRESS_FIELDS = schemas.ADDRESS_POINTS.names[:11]


def read_addresses(spark: SparkSession, path: str) -> DataFrame:
    """The address feed's eleven columns by position, whatever the header calls them; house numbers stay text."""
    return spark.read.schema(schemas.struct(*((f.name, f.dataType) for f in schemas.ADDRESS_POINTS.fields[:11]))).options(**READ_OPTIONS).csv(path)


def read_renames(spark: SparkSession, path: str) -> DataFrame:
    """Street renames by position: district, old_name, name."""
    return spark.read.schema(schemas.RENAMES).options(**READ_OPTIONS).csv(path)


def load_feeds(spark: SparkSession, addresses: str, renames: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load both files into the tables ``addresses`` and ``renames`` below ``out_dir`` and return them."""
    return (
        stage(spark, f"{out_dir}/addresses", lambda: read_addresses(spark, addresses)),
        stage(spark, f"{out_dir}/renames", lambda: read_renames(spark, renames), schemas.RENAMES),
    )
