"""Strict JSON parsing, and the message payload codec: readings as six-field JSON objects in UTF-8 bytes."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.schemas import READING_FIELDS, READING_SCHEMA

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, body) -> Column:
    """An expression over a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def parse_one(text: Column, schema: T.DataType) -> Column:
    """The text as a value of ``schema``; null unless it is exactly one JSON value of that kind.

    Spark's parser ignores what follows the first value. Inside an array it does not, except
    after a bracket that closes the array early, so texts with one are parsed inside an object too.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), STRICT)
    inside = F.from_json(F.concat(F.lit('{"one":'), text, F.lit("}")), T.StructType([T.StructField("one", schema)]), STRICT)["one"]
    whole = ~text.contains("]") | inside.isNotNull()
    return bound(listed, lambda found: F.when((F.size(found) == 1) & whole, F.get(found, F.lit(0))))


# Spark's text of a JSON number with a fraction or an exponent, such as 1.0E-5 for 0.00001; a string may read the same.
ROUGH_NUMBER = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"


def shortest_decimal(number: Column) -> Column:
    """A finite double in plain decimals without needless zeros: 100, 0.00001, -1.5."""
    text = F.abs(number).cast("string")
    digits = F.regexp_extract(text, r"^([0-9]+)\.([0-9]+)", 1), F.regexp_replace(F.regexp_extract(text, r"^([0-9]+)\.([0-9]+)", 2), "0+$", "")
    point = F.length(digits[0]) + F.coalesce(F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))

    def placed(every, point):
        return (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), every))
                .when(point >= F.length(every), F.rpad(every, point, "0"))
                .otherwise(F.concat(F.substring(every, F.lit(1), point), F.lit("."), F.substring(every, point + 1, F.length(every)))))

    return F.concat(F.when(number < 0, "-").otherwise(""), placed(F.concat(*digits), point))


def text_fields(text: Column, schema: T.StructType) -> Column:
    """The members of one JSON object as text: strings unchanged, numbers as their shortest decimals."""
    names = schema.names
    numbers = F.from_json(text, T.StructType([T.StructField(n, T.DoubleType()) for n in names]), STRICT)

    def plain(found, values):
        return F.struct(*[F.when(F.abs(values[n]) < float("inf"), shortest_decimal(values[n])).otherwise(found[n]).alias(n) for n in names])

    def with_numbers(found):
        rough = reduce(or_, [F.coalesce(found[n].contains(".") & found[n].rlike(ROUGH_NUMBER), F.lit(False)) for n in names])
        return F.when(rough, bound(numbers, lambda values: plain(found, values))).otherwise(found)

    return bound(parse_one(text, schema), with_numbers)


def parse_payload(value) -> Column:
    """The six reading fields of a payload; null when it is not the text of one JSON object."""
    return text_fields(_col(value).cast("string"), READING_SCHEMA)


def is_bad_parsed(value, parsed) -> Column:
    """Bad-message test from a value and its :func:`parse_payload` result."""
    v, r = _col(value), _col(parsed)
    return v.isNotNull() & (~F.coalesce(F.is_valid_utf8(v.cast("string")), F.lit(False))
                            | r.isNull())


def encode_payload(*fields) -> Column:
    """UTF-8 JSON object of the reading fields; null fields are omitted."""
    cols = fields or READING_FIELDS
    return F.to_json(F.struct(*[_col(c).alias(n) for c, n in zip(cols, READING_FIELDS)])).cast("binary")
