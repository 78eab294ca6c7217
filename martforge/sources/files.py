"""Loading delimited text files from storage with an explicit schema.

Loads are typed by position: the schema names every column, the header line is
skipped, and nothing is inferred.  In strict mode one malformed line fails the
whole load (Spark's ``FAILFAST``); otherwise malformed lines are returned apart
with their raw text, so the good rows can be written and the bad ones
quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martforge.sources.landed import split_delimited


def load_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", header: bool = True,
             strict: bool = True, encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame | None]:
    """Read a delimited file into typed columns; return (rows, malformed lines).

    ``strict`` makes any malformed line fail the load when the rows are read
    (Spark's ``FAILFAST``), and returns no malformed lines.  Otherwise the file
    is read as lines, split honouring double quotes, and a line is malformed
    when its field count differs from the schema or a non-empty value does not
    cast to its column type; malformed lines come back with their file and
    text.  Empty fields are NULL.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    if strict:
        reader = (spark.read.option("sep", sep).option("header", str(header).lower()).option("encoding", encoding)
                  .option("quote", '"').option("escape", '"').option("mode", "FAILFAST"))
        return reader.schema(schema).csv(path), None
    lines = spark.read.option("encoding", encoding).text(path).select(
        F.input_file_name().alias("source"), F.col("value").alias("line"))
    if header:
        # The header is the first line of each file; its text equals the column names.
        names = sep.join(f.name for f in schema.fields)
        lines = lines.where(F.regexp_replace(F.col("line"), "^\ufeff", "") != F.lit(names))
    fields = split_delimited(F.col("line"), len(schema.fields), sep)
    typed = [F.get(fields, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    bad_cast = None
    for i, f in enumerate(schema.fields):
        test = F.get(fields, i).isNotNull() & F.get(fields, i).try_cast(f.dataType).isNull()
        bad_cast = test if bad_cast is None else bad_cast | test
    parsed = lines.select("source", "line", fields.isNull().alias("_short"), bad_cast.alias("_bad"), *typed)
    malformed = F.col("_short") | F.col("_bad")
    good = parsed.where(~malformed).select(*[f.name for f in schema.fields])
    bad = parsed.where(malformed).select("source", "line")
    return good, bad


def load_padded_sheet(spark: SparkSession, path: str, columns: list[str], sep: str = ";",
                      total_fields: int | None = None) -> DataFrame:
    """Read a delimited sheet whose lines carry trailing empty fields, keeping the named columns.

    Every field is read as text (a schema shorter than the line would make
    ``FAILFAST`` reject it), then the first ``len(columns)`` are kept and
    renamed.  Quoting is off: commas and quotes are ordinary characters.  A
    byte-order mark in the header line is harmless because the header is
    skipped.
    """
    width = total_fields or len(columns)
    raw = StructType([StructField(f"_f{i}", StringType(), True) for i in range(width)])
    df = (spark.read.schema(raw).option("sep", sep).option("header", "true").option("quote", "\u0000")
          .option("mode", "PERMISSIVE").csv(path))
    return df.select(*[F.col(f"_f{i}").alias(c) for i, c in enumerate(columns)])
