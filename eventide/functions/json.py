"""Strict JSON validation and field extraction with Spark built-ins.

Bodies are validated with ``try_parse_json`` (strict JSON: unquoted keys,
single quotes, NaN and leading zeros fail) and must be one
object with nothing after it.  Fields are then read as text in one
``from_json`` pass, which keeps each number's spelling, or from the variant
where a JSON null must be told apart from an absent field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import SIGNED_DIGITS

# Parser options for standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false"}


def integer_list(text: Column, sql_type: str = "int") -> tuple[Column, Column]:
    """Read a JSON array (given as its JSON text) of integers; empty reads as null.

    ``bad`` is true when the text is present but is not an array, or holds an
    element that is not an integer (JSON integer or digit string) in range.
    """
    arr = F.when(text.startswith("["), F.from_json(text, "array<string>", STRICT_JSON))

    def elem(e: Column) -> Column:
        return F.when(e.rlike(SIGNED_DIGITS), e.try_cast(sql_type))

    values = F.transform(arr, elem)
    bad = text.isNotNull() & (arr.isNull() | F.exists(values, lambda x: x.isNull()))
    return F.when(~bad & (F.size(values) > 0), values), bad


def with_object(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the variant of ``text`` when it is exactly one JSON object, else null.

    The text is parsed as the first element of an array that ends with the
    text's own digest.  Anything after the object moves or breaks that element,
    which a parser that stops at the object's end would not notice.  The parsed
    array has a column of its own, so that each text is parsed once.

    An object may repeat a key; the last value counts.  The session is set to
    accept that, as Spark refuses such objects by default.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = df.withColumn("_digest", F.md5(text.cast("binary")))
    df = df.withColumn("_parsed", F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.col("_digest"), F.lit('"]'))))
    whole = F.try_variant_get("_parsed", "$[1]", "string") == F.col("_digest")
    found = F.when(text.rlike(r"^[ \t\r\n]*\{") & whole, F.variant_get("_parsed", "$[0]", "variant"))
    return df.withColumn(name, found).drop("_parsed", "_digest")


# What stands before a number, whole strings included, and the number.
_NUMBER = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def text_fields(text: Column, v: Column, names: list[str]) -> Column:
    """A struct of an object's fields as text, numbers spelled as they are in ``text``.

    ``from_json`` rewrites numbers such as ``1.50`` and ``1e3``.  Where a text has
    one of those, its numbers are quoted first and number fields read from that.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    plain = F.from_json(text, schema, STRICT_JSON)
    quoted = F.from_json(F.regexp_replace(text, _NUMBER, '$1"$2"'), schema, STRICT_JSON)
    number = {n: kind(v, n).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") for n in names}
    exact = F.struct(*[F.when(number[n], quoted[n]).otherwise(plain[n]).alias(n) for n in names])
    return F.when(v.isNotNull(), F.when(text.rlike("[0-9][.eE]|-0"), exact).otherwise(plain))


def kind(v: Column, name: str) -> Column:
    """The SQL type of a field's JSON value, such as ``STRING``, ``BIGINT`` or ``ARRAY<BIGINT>``."""
    return F.schema_of_variant(field(v, name))


def _path(name: str) -> str:
    return f"$['{name}']" if not name.isidentifier() else f"$.{name}"


def field(v: Column, name: str) -> Column:
    """The field as a variant; SQL null when absent, variant null for JSON null."""
    return F.variant_get(v, _path(name), "variant")
