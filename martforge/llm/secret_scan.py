"""Find credentials in texts, by known forms and by tests of randomness.

Assignments to names like "password", access keys and long hexadecimal strings
are found by their form. Other strings are secrets if they look drawn at
random. For the encoding that a string's characters suggest, three tests must
not contradict randomness: the chi-squared test of an even use of the alphabet,
the runs test and the serial correlation of neighbours. As short strings pass
such tests easily, each string also needs evidence against ordinary text: a
p-value for having so few repeated characters at its length. The
Benjamini-Hochberg procedure over all strings of the corpus keeps the share of
false discoveries below ``FALSE_SHARE``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.spans import apart, listed, number_of, spans
from martforge.sources.tables import read_table

FALSE_SHARE = 0.01
#: Largest deviation from randomness, in standard deviations, that a test lets pass.
TOLERANCE = 3.3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Names of the encodings with their alphabets, and how often two characters of ordinary text in it agree. The first
#: one that has all characters of a string counts: a larger alphabet makes long random strings look uneven.
ENCODINGS = {
    "hex": ("0123456789abcdef", 0.12),
    "upper_hex": ("0123456789ABCDEF", 0.12),
    "base32": (_UPPER + "234567", 0.065),
    "lower_base32": (_LOWER + "234567", 0.065),
    "base36": ("0123456789" + _LOWER, 0.065),
    "upper_base36": (_UPPER + "0123456789", 0.065),
    "base58": ("123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz", 0.055),
    "base62": (_UPPER + _LOWER + "0123456789", 0.055),
    "base64": (_UPPER + _LOWER + "0123456789+/", 0.055),
    "url_base64": (_UPPER + _LOWER + "0123456789_-", 0.055),
    "mixed": (_UPPER + _LOWER + "0123456789+/_-", 0.055),
}
KINDS = ("assign", "access", "hex")


def known_forms(text: Column) -> Column:
    """Assignments, access keys and hexadecimal strings."""
    value = r"[A-Za-z0-9+/_.=-]"
    name = r"(?i:password|passwd|secret|token|api_?key)"
    long_value = rf"^{name}[\"']?\x20*[:=]\x20*[\"']?{value}{{8,}}$"
    return F.concat(
        spans(text, "assign", 0, rf"{name}[\"']?\x20*+[:=]\x20*+[\"']?{value}++", text.contains("=") | text.contains(":"),
              lambda v: v.rlike(long_value)),
        spans(text, "access", 1, "AKIA[A-Z0-9]{12,}+", text.contains("AKIA"), lambda v: F.lit(True)),
        spans(text, "hex", 2, "(?<![0-9a-f])[0-9a-f]{32,}+", text.rlike("[0-9][0-9a-f]{8}|[0-9a-f]{32}"), lambda v: F.lit(True)))


def candidates(text: Column) -> Column:
    """Strings of 20 or more characters of an encoding, with at least one digit and one letter."""
    return spans(text, "random", 3, r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+",
                 text.rlike("[0-9]"), lambda v: F.lit(True))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where functions of array elements need it."""
    return F.transform(F.array(value), use)[0]


def battery(value: Column) -> Column:
    """Largest deviation from randomness (``worst``) and the evidence against ordinary text (``evidence``).

    ``evidence`` is the negative decimal logarithm of a p-value.
    """
    encoding = F.coalesce(*[F.when(~value.rlike(f"[^{alphabet}]"), F.struct(
        F.lit(alphabet).alias("alphabet"), F.lit(float(len(alphabet))).alias("letters"), F.lit(agree).alias("agree")))
        for alphabet, agree in ENCODINGS.values()])
    characters = F.split(value, "(?!^)")
    times = lambda c: F.length(value) - F.length(F.replace(value, c, F.lit("")))
    squares = F.aggregate(F.transform(F.array_distinct(characters), lambda c: times(c).cast("double")), F.lit(0.0),
                          lambda s, n: s + n * n)
    codes = lambda e: F.transform(characters, lambda c: F.instr(e["alphabet"], c).cast("double"))
    return bound(encoding, lambda e: bound(
        F.struct(codes(e).alias("codes"), squares.alias("squares"), e["letters"].alias("letters"), e["agree"].alias("agree")),
        deviations))


def deviations(string: Column) -> Column:
    """The results of :func:`battery` from a string's character codes and the squared counts of its characters."""
    codes, squares, letters, agree = (string[n] for n in ("codes", "squares", "letters", "agree"))
    size = F.size(codes).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    neighbours = lambda values, of: F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1),
                                               F.slice(values, F.lit(2), F.size(values) - 1), of)

    spread = 2 / (9 * (letters - 1))
    even = (F.cbrt(F.greatest(letters / size * squares - size, F.lit(0.0)) / (letters - 1)) - 1 + spread) / F.sqrt(spread)

    high = F.transform(codes, lambda c: c > letters / 2)
    ones = F.size(F.filter(high, lambda b: b)).cast("double")
    runs = F.size(F.filter(neighbours(high, lambda a, b: a != b), lambda b: b)) + 1.0
    mean = 1 + 2 * ones * (size - ones) / size
    order = F.abs(runs - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (size - 1), F.lit(0.05)))

    around = bound(total(codes) / size, lambda centre: F.transform(codes, lambda c: c - centre))
    serial = bound(around, lambda x: F.abs(total(neighbours(x, lambda a, b: a * b)) / F.greatest(
        total(F.transform(x, lambda v: v * v)), F.lit(1e-9)))) * F.sqrt(size)

    expected = size * (size - 1) / 2 * agree
    below = F.greatest((expected - (squares - size) / 2) / F.sqrt(expected), F.lit(0.0))
    evidence = (below * below / 2 + F.log(below * 2.5066 + 2)) / F.log(F.lit(10.0))  # tail of the normal distribution
    return F.struct(F.greatest(even, order, serial).alias("worst"), evidence.alias("evidence"))


def tested(text: Column, taken: Column) -> Column:
    """Candidates outside the spans already taken, each with its test results."""
    return F.transform(apart(candidates(text), taken), lambda s: F.struct(s.alias("span"), battery(s["value"]).alias("test")))


def threshold(docs: DataFrame, text_col: str = "text") -> float:
    """Evidence that a string needs so that at most ``FALSE_SHARE`` of the secrets found are ordinary text.

    Counts all candidates of the corpus by tenths of evidence, a table of at
    most a few hundred rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = (docs.select(text.alias("text")).filter(F.col("text").rlike("[0-9]"))
            .select(F.explode(tested(F.col("text"), known_forms(F.col("text")))).alias("found")))
    bins = (rows.groupBy(F.least(F.floor(F.col("found.test.evidence") * 10), F.lit(500)).alias("bin"))
            .count().orderBy(F.desc("bin")).collect())
    every, so_far, best = sum(r["count"] for r in bins), 0, float("inf")
    for row in bins:
        so_far += row["count"]
        if 10 ** (-row["bin"] / 10) <= FALSE_SHARE * so_far / every:
            best = row["bin"] / 10
    return best


def secrets(docs: DataFrame, evidence: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of each text: ``doc_id``, ``base`` (known forms) and ``spans`` (with the random strings).

    Spans are structs of ``rank``, ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``value``. Null texts count as empty; every input row gives one
    row, repeated ones too. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", known_forms(F.col("text")).alias("base"))
    random = F.filter(tested(F.col("text"), F.col("base")),
                      lambda f: (f["test"]["worst"] <= TOLERANCE) & (f["test"]["evidence"] >= evidence))
    return rows.select("doc_id", "base", F.concat("base", F.transform(random, lambda f: f["span"])).alias("spans"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each known form, their digest and all secrets found."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets(docs, threshold(docs))
    return found.select("doc_id", *[number_of(F.col("base"), k).alias(f"n_{k}")
                      for k in KINDS],
                        F.sha2(listed(F.col("base"), by_start=True), 256).alias("base_sha256"),
                        listed(F.col("spans"), by_start=True).alias("spans"))
