"""The CSV dialect shared by all readers and writers: RFC 4180, UTF-8, with a header."""

from pyspark.sql import DataFrame, SparkSession

# Quotes inside a field are escaped by doubling. Without charToEscapeQuoteEscaping, the parser
# treats U+0000 as an escape character and drops it.
QUOTING_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Preserve whitespace and line endings so that strings round-trip unchanged.
LOSSLESS_CSV_OPTIONS = QUOTING_OPTIONS | {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an external CSV file or directory, with one string column per header field."""
    return spark.read.options(**QUOTING_OPTIONS).csv(
        path, header=True, multiLine=True, enforceSchema=False
    )
