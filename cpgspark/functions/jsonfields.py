"""Typed access to members of JSON event values.

Topic values are parsed once into a Variant, and each member a job needs is
extracted once, together with its JSON type (``STRING``, ``BIGINT``,
``VOID`` for a JSON null, null when absent).  A member is read as a column
only when its JSON type fits: a string line number is not an integer, and a
number is not a string.

Parsed objects and members are produced as the output of a one-row
generator.  Filters on them then cannot be pushed below the parse and
inlined, so the value is parsed and each member extracted exactly once per
record however many checks read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INTEGRAL_DECIMAL = "^DECIMAL\\(\\d+,0\\)$"


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` as generator output: evaluated once per row, and a
    boundary that filters and projections above cannot inline through."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))


def is_utf8(value: Column) -> Column:
    return F.coalesce(F.is_valid_utf8(value.cast("string")), F.lit(False))


END_MARK = f"end of value {uuid.uuid4()}"  # no value can hold it


def _listed(value: Column) -> Column:
    """The value parsed as the first element of a list whose second one is the end mark:
    the parser stops after the first value, and anything behind it breaks the list or
    moves the mark."""
    return F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit(f',"{END_MARK}"]')))


def _only_object(value: Column, listed: Column, first: Column) -> Column:
    element = lambda at: F.try_variant_get(listed, f"$[{at}]", "string")
    alone = (element(1) == END_MARK) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(is_utf8(value) & alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def parse_object(value: Column) -> Column:
    """Variant of a binary value holding exactly one JSON object, else null.  For many rows
    use :func:`with_object`, which parses each value once."""
    listed = _listed(value)
    return _only_object(value, listed, F.try_variant_get(listed, "$[0]", "variant"))


def with_object(records: DataFrame) -> DataFrame:
    """Add ``obj``, the record's value as a Variant when it is one object
    (kept as is when the records already carry it)."""
    if "obj" in records.columns:
        return records
    value, listed = F.col("value"), F.col("_listed")
    parsed = computed_once(records, _listed=_listed(value))
    parsed = computed_once(parsed, _first=F.try_variant_get(listed, "$[0]", "variant"))
    return computed_once(parsed, obj=_only_object(value, listed, F.col("_first"))).drop("_listed", "_first")


def with_members(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add ``m_<name>`` (the member as a Variant) and ``t_<name>`` (its JSON
    type) for each name not extracted yet; needs ``obj``."""
    names = [n for n in dict.fromkeys(names) if f"m_{n}" not in df.columns]
    if not names:
        return df
    members = computed_once(df, **{f"m_{n}": F.variant_get(F.col("obj"), f"$['{n}']", "variant")
                                   for n in names})
    return computed_once(members, **{f"t_{n}": F.schema_of_variant(F.col(f"m_{n}")) for n in names})


def json_type(name: str) -> Column:
    return F.col(f"t_{name}")


def present(name: str) -> Column:
    """The member exists (a JSON null counts as present)."""
    return json_type(name).isNotNull()


def is_string(name: str) -> Column:
    return F.coalesce(json_type(name) == "STRING", F.lit(False))


def is_integer(name: str) -> Column:
    t = json_type(name)
    return F.coalesce(t.isin(*INTEGER_TYPES) | t.rlike(_INTEGRAL_DECIMAL), F.lit(False))


def is_number(name: str) -> Column:
    t = json_type(name)
    return F.coalesce(t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"),
                      F.lit(False))


def string_member(name: str) -> Column:
    """The member when it is a JSON string, else null."""
    return F.when(is_string(name), F.variant_get(F.col(f"m_{name}"), "$", "string"))


def int_member(name: str) -> Column:
    """The member when it is a JSON integer that fits an int, else null."""
    return F.when(is_integer(name), F.try_variant_get(F.col(f"m_{name}"), "$", "int"))


def number_member(name: str) -> Column:
    return F.when(is_number(name), F.try_variant_get(F.col(f"m_{name}"), "$", "double"))


def member_names(value: Column) -> Column:
    """Sorted, distinct member names of a JSON object value."""
    return F.array_sort(F.array_distinct(F.json_object_keys(value.cast("string"))))
