"""Parsing raw text files that were landed one row per line.

``landed_lines`` holds ``(source, line_no, line)`` rows; every file starts with
its header line.  Parsing is done with column expressions (regular-expression
splits, strict date parsing, ``try_cast``), so files of any size are parsed in
parallel on the executors and no line passes through Python.

Three kinds of file are understood:

* ``clients-*.csv``: comma-separated with double-quoted fields; a quoted field
  may hold commas and a doubled quote stands for one quote character;
* ``client_ages-*.csv``: ``client_id,age`` staging rows;
* ``staff_sheet-*.csv``: a wide employee sheet, ``;``-separated without
  quoting, whose first ten fields carry data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLIENT_COLUMNS = ["client_id", "client_firstname", "client_lastname", "client_email", "client_phone",
                  "client_city"]
STAFF_SHEET_COLUMNS = ["full_name", "dob", "email", "home_address", "position", "department",
                       "department_address", "manager_name", "period", "salary"]

_WHOLE_NUMBER = r"^[0-9]+$"
_STRICT_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
DATE_FORMAT = "dd.MM.yyyy"


def data_lines(landed: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose name starts with ``prefix``, headers skipped."""
    return landed.where(F.col("source").startswith(prefix) & (F.col("line_no") > 1))


def whole_number(text: Column) -> Column:
    """The text as a bigint when it is a whole number, else NULL."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def split_delimited(line: Column, count: int, sep: str = ",") -> Column:
    """The ``count`` fields of a delimited line as an array; NULL if the line has another number of fields.

    Separators inside double quotes belong to the field, and a doubled quote
    there stands for one quote. Empty fields are NULL.
    """
    names = [f"f{i}" for i in range(count)]
    schema = ", ".join(f"{name} string" for name in [*names, "malformed"])
    # the limit that the CSV parser sets on the length of a field does not apply
    options = {"sep": sep, "quote": '"', "escape": '"', "maxCharsPerColumn": "-1", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "malformed"}
    row = F.from_csv(line, schema, options)
    fields = F.array(*[F.nullif(row[name], F.lit("")) for name in names])
    return F.when((line != "") & row["malformed"].isNull(), fields)


def client_lines(landed: DataFrame) -> DataFrame:
    """Data lines of the clients files split into fields.

    Columns: source, line_no, line, fields (array), n_fields (0 if the line is
    malformed), client_id (the
    first field as a whole number, NULL otherwise).
    """
    lines = data_lines(landed, "clients-").select("source", "line_no", "line",
                                                  split_delimited(F.col("line"), len(CLIENT_COLUMNS)).alias("fields"))
    return lines.select("source", "line_no", "line", "fields", F.coalesce(F.size("fields"), F.lit(0)).alias("n_fields"),
                        whole_number(F.get(F.col("fields"), 0)).alias("client_id"))


def client_rows(lines: DataFrame) -> DataFrame:
    """Typed client columns of parsed client lines (values kept as written)."""
    cols = [F.col("client_id")] + [F.get(F.col("fields"), i).alias(c) for i, c in enumerate(CLIENT_COLUMNS) if i > 0]
    return lines.select("source", "line_no", *cols)


def staging_ages(landed: DataFrame) -> DataFrame:
    """``client_ages`` lines as (client_id, age, source, line_no).

    A line splits at its first comma.  Lines whose id is not a whole number
    are dropped; an empty or non-integer age is NULL.
    """
    lines = data_lines(landed, "client_ages-")
    id_text = F.substring_index(F.col("line"), ",", 1)
    age_text = F.when(F.instr(F.col("line"), ",") > 0,
                      F.substring(F.col("line"), F.instr(F.col("line"), ",") + 1, 1 << 30))
    age = F.when(age_text.rlike(r"^-?[0-9]+$"), age_text.try_cast("int"))
    return (lines.select("source", "line_no", whole_number(id_text).alias("client_id"), age.alias("age"))
            .where(F.col("client_id").isNotNull()))


def staff_sheet_lines(landed: DataFrame) -> DataFrame:
    """The staff sheet files as ten named text columns, one row per data line.

    Fields after the tenth are ignored; an empty or missing field is NULL.
    """
    parts = F.split(F.col("line"), ";", -1)
    cols = [F.nullif(F.try_element_at(parts, F.lit(i + 1)), F.lit("")).alias(c)
            for i, c in enumerate(STAFF_SHEET_COLUMNS)]
    return data_lines(landed, "staff_sheet-").select("source", "line_no", *cols)


def strict_date(text: Column) -> Column:
    """A ``dd.MM.yyyy`` text as a date; NULL unless it is exactly that form and a real date."""
    return F.when(text.rlike(_STRICT_DATE), F.try_to_date(text, DATE_FORMAT))


def split_address(text: Column) -> tuple[Column, Column, Column]:
    """``'City, building street'`` as (city, building, street).

    The city is the trimmed text before the first comma.  In the trimmed rest,
    the building is the first word if it starts with a digit, or the first two
    words if only the second does; the street is what follows.  Without a
    comma the text is the city alone.
    """
    has_comma = F.instr(text, ",") > 0
    city = F.nullif(F.trim(F.substring_index(text, ",", 1)), F.lit(""))
    rest = F.trim(F.substring(text, F.instr(text, ",") + 1, 1 << 30))
    one = r"^([0-9]\S*)(?:\s+(.*))?$"
    two = r"^(\S+\s+[0-9]\S*)(?:\s+(.*))?$"
    starts_digit = rest.rlike(r"^[0-9]")
    second_digit = rest.rlike(r"^\S+\s+[0-9]")
    building = (F.when(starts_digit, F.regexp_extract(rest, one, 1))
                .when(second_digit, F.regexp_extract(rest, two, 1)))
    street = (F.when(starts_digit, F.regexp_extract(rest, one, 2))
              .when(second_digit, F.regexp_extract(rest, two, 2))
              .otherwise(rest))
    building = F.when(has_comma, F.nullif(building, F.lit("")))
    street = F.when(has_comma, F.nullif(street, F.lit("")))
    return F.when(has_comma, city).otherwise(F.nullif(F.trim(text), F.lit(""))), building, street


def without_blanks(column: str) -> Column:
    """The text of a number without blanks between its digits."""
    return F.regexp_replace(F.col(column), r"[\s\p{Z}]", "")


def parse_staff_sheet(lines: DataFrame, *also: Column) -> DataFrame:
    """Typed staff sheet rows from :func:`staff_sheet_lines`.

    Names split at the first blank; dates are strict ``dd.MM.yyyy``; the period
    splits at ``' - '`` and is open when its end is ``now``; blanks are dropped
    from salaries, which must then be all digits.  ``also`` adds columns made
    from the lines.
    """
    name = F.col("full_name")
    blank = F.instr(name, " ")
    first = F.when(blank > 0, F.substring(name, 1, blank - 1)).otherwise(name)
    last = F.when(blank > 0, F.substring(name, blank + 1, 1 << 30))
    home_city, home_building, home_street = split_address(F.col("home_address"))
    dep_city, dep_building, dep_street = split_address(F.col("department_address"))
    sep = F.instr(F.col("period"), " - ")
    start_text = F.when(sep > 0, F.substring(F.col("period"), 1, sep - 1)).otherwise(F.col("period"))
    end_text = F.when(sep > 0, F.substring(F.col("period"), sep + 3, 1 << 30))
    salary_text = without_blanks("salary")
    return lines.select(
        "source", "line_no",
        first.alias("first_name"), last.alias("last_name"),
        strict_date(F.col("dob")).alias("dob"), "email",
        home_city.alias("home_city"), home_building.alias("home_building"), home_street.alias("home_street"),
        "position", "department",
        dep_city.alias("dep_city"), dep_building.alias("dep_building"), dep_street.alias("dep_street"),
        "manager_name",
        strict_date(start_text).alias("start_date"), strict_date(end_text).alias("end_date"),
        F.coalesce(end_text == "now", F.lit(False)).alias("period_open"),
        F.when(salary_text.rlike(_WHOLE_NUMBER), salary_text.try_cast("bigint")).alias("salary"),
        *also,
    )
