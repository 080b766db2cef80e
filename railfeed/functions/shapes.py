"""Strict JSON shapes over Spark VARIANT values.

A record shape is described once, as nested ``Struct`` / ``Arr`` / scalar
specs.  From that single description we generate

* the Spark ``DataType`` of the typed record,
* a boolean column saying whether a VARIANT value fits the shape exactly, and
* a column holding the typed value (with Dutch keys renamed to field names).

Spark's own JSON readers are lenient (they turn numbers into strings, wrap
lone objects in arrays, null a whole array for one bad element), so fitting
is checked leaf by leaf on the parsed VARIANT instead.  Everything here is a
built-in expression, evaluated inside the JVM.

Scalar rules:

* ``string``: a JSON string (empty allowed).
* ``boolean``: a JSON boolean.
* ``int``: a whole number within 32 bits, or JSON-number text of one
  (``3.0`` and ``"3"`` fit, ``3.5`` does not).
* ``double``: a number, or JSON-number text.

A required field must be present and not null.  An optional field may be
absent, null, or a fitting value.  An array must be present (it may be
empty) and every element must fit.  Unknown keys are ignored and key names
are case-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING = "string"
BOOLEAN = "boolean"
INT = "int"
DOUBLE = "double"

# Text of a JSON number, as accepted for numeric fields given as strings.
JSON_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$(?!\n)"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


@dataclass(frozen=True)
class OneOf:
    """An object with exactly one member, named one of ``names``, holding an object.

    This is how an enumeration value is written as a tagged object, e.g.
    ``{"FAULT": {}}``; its typed value is the member name.
    """

    names: tuple


@dataclass(frozen=True)
class Arr:
    """A JSON array whose elements all fit ``elem``."""

    elem: object


@dataclass(frozen=True)
class Fld:
    """One member of a struct.

    ``name`` is the field name of the typed record, ``key`` the JSON key it is
    read from (the same unless the feed uses another language).
    """

    name: str
    type: object
    required: bool = True
    key: str | None = None

    @property
    def json_key(self) -> str:
        return self.key or self.name


@dataclass(frozen=True)
class Struct:
    """A JSON object with the given members; other keys are ignored."""

    name: str
    fields: tuple = field(default_factory=tuple)

    def field(self, name: str) -> Fld:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


def spark_type(t) -> T.DataType:
    """Spark type of the typed value of a spec."""
    if isinstance(t, Struct):
        return T.StructType(
            [T.StructField(f.name, spark_type(f.type), True) for f in t.fields]
        )
    if isinstance(t, Arr):
        return T.ArrayType(spark_type(t.elem), True)
    if isinstance(t, OneOf):
        return T.StringType()
    return {
        STRING: T.StringType(),
        BOOLEAN: T.BooleanType(),
        INT: T.IntegerType(),
        DOUBLE: T.DoubleType(),
    }[t]


# ---------------------------------------------------------------------------
# VARIANT inspection helpers (Columns)


def member(v: Column, key: str) -> Column:
    """The member ``key`` of an object as VARIANT; SQL null when absent."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(v, f'$["{escaped}"]', "variant")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def is_object(v: Column) -> Column:
    """True when the VARIANT is a JSON object (cheap: a cast to an empty struct)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def as_array(v: Column) -> Column:
    """The VARIANT as ``array<variant>``; null when it is not a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_type(v: Column) -> Column:
    """JSON type name: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(is_json_null(v), F.lit("null"))
        .when(is_object(v), F.lit("object"))
        .when(as_array(v).isNotNull(), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


# ---------------------------------------------------------------------------
# Generators
#
# A value is first cast, in one native pass, to a "skeleton": the shape's
# structs and arrays with every scalar left as VARIANT.  The cast itself
# checks that objects are objects and arrays are arrays (a failed cast makes
# the whole skeleton null).  The fit predicate and the typed value then read
# plain struct fields, so no VARIANT path is walked more than once.
#
# Predicates and values are generated as SQL text and handed to Spark as one
# expression each, which keeps plan construction cheap for deep shapes.


def quote(name: str) -> str:
    """A SQL identifier for a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _deferred(f: Fld) -> bool:
    """Optional structs and arrays stay VARIANT in the skeleton.

    Spark's cast to a struct turns a nested member of the wrong JSON type
    into null, which for an optional member would read as "absent".  Such
    members are therefore kept as VARIANT and cast on their own, where a
    failed cast is visible.
    """
    return not f.required and not _is_scalar(f.type)


def skeleton_ddl(t) -> str:
    """DDL of the skeleton of a spec: its structs and arrays, scalars as variant."""
    if isinstance(t, Struct):
        inner = ",".join(
            f"{quote(f.json_key)}:{'variant' if _deferred(f) else skeleton_ddl(f.type)}"
            for f in t.fields
        )
        return f"struct<{inner}>"
    if isinstance(t, Arr):
        return f"array<{skeleton_ddl(t.elem)}>"
    return "variant"


def skeleton(v: Column, t) -> Column:
    """The skeleton of a VARIANT; null when its objects or arrays do not line up."""
    return F.try_variant_get(v, "$", skeleton_ddl(t))


def _is_scalar(t) -> bool:
    return not isinstance(t, (Struct, Arr))


_NUMBER_TYPES = "('BIGINT','DOUBLE','FLOAT','INT','SMALLINT','TINYINT')"


def _is_number_sql(tp: str) -> str:
    return f"({tp} IN {_NUMBER_TYPES} OR startswith({tp}, 'DECIMAL'))"


def _numeric_text_sql(v: str, tp: str) -> str:
    s = f"try_variant_get({v}, '$', 'string')"
    return f"CASE WHEN {tp} = 'STRING' AND {s} RLIKE {_lit(JSON_NUMBER_TEXT)} THEN {s} END"


def _int_decimal_sql(v: str) -> str:
    tp = f"schema_of_variant({v})"
    num = f"CASE WHEN {_is_number_sql(tp)} THEN try_variant_get({v}, '$', 'decimal(38,10)') END"
    txt = f"try_cast({_numeric_text_sql(v, tp)} AS decimal(38,10))"
    return f"coalesce({num}, {txt})"


def _is_whole_sql(v: str) -> str:
    """Whether a number, or the text of one, has nothing after its point once the exponent is applied.

    Read off the digits, since a cast would round digits away.
    """
    t = f"try_variant_get({v}, '$', 'string')"
    digits = f"replace(regexp_extract({t}, '^-?([0-9.]+)', 1), '.', '')"
    rest = f"trim(TRAILING '0' FROM {digits})"
    after_point = f"length(regexp_extract({t}, '[.]([0-9]+)', 1))"
    exponent = f"try_cast(concat('0', regexp_extract({t}, '[eE][+]?([0-9]+)', 1)) AS int)"
    lowered = f"try_cast(concat('0', regexp_extract({t}, '[eE]-([0-9]+)', 1)) AS int)"
    return f"({rest} = '' OR {after_point} - {exponent} + {lowered} <= length({digits}) - length({rest}))"


def _one_of_sql(v: str) -> str:
    m = f"try_variant_get({v}, '$', 'map<string,variant>')"
    return (
        f"CASE WHEN size({m}) = 1 AND try_variant_get(map_values({m})[0], '$', 'struct<>') "
        f"IS NOT NULL THEN map_keys({m})[0] END"
    )


def _scalar_fits_sql(v: str, kind) -> str:
    if isinstance(kind, OneOf):
        names = ", ".join(_lit(n) for n in kind.names)
        return f"coalesce({_one_of_sql(v)} IN ({names}), false)"
    tp = f"schema_of_variant({v})"
    if kind == STRING:
        return f"{tp} = 'STRING'"
    if kind == BOOLEAN:
        return f"{tp} = 'BOOLEAN'"
    if kind == INT:
        d = _int_decimal_sql(v)
        return (
            f"coalesce({d} >= {_INT_MIN} AND {d} <= {_INT_MAX} "
            f"AND ({tp} = 'BIGINT' OR {_is_whole_sql(v)}), false)"
        )
    if kind == DOUBLE:
        return f"({_is_number_sql(tp)} OR {_numeric_text_sql(v, tp)} IS NOT NULL)"
    raise ValueError(kind)


def _scalar_value_sql(v: str, kind) -> str:
    if isinstance(kind, OneOf):
        return _one_of_sql(v)
    if kind == STRING:
        return f"try_variant_get({v}, '$', 'string')"
    if kind == BOOLEAN:
        return f"try_variant_get({v}, '$', 'boolean')"
    if kind == INT:
        return f"CAST({_int_decimal_sql(v)} AS int)"
    if kind == DOUBLE:
        tp = f"schema_of_variant({v})"
        return (
            f"coalesce(CASE WHEN {_is_number_sql(tp)} THEN try_variant_get({v}, '$', 'double') END, "
            f"try_cast({_numeric_text_sql(v, tp)} AS double))"
        )
    raise ValueError(kind)


def _present_sql(x: str, t) -> str:
    if _is_scalar(t):
        return f"({x} IS NOT NULL AND NOT is_variant_null({x}))"
    return f"({x} IS NOT NULL)"


def _deferred_cast(fx: str, t) -> str:
    return f"try_variant_get({fx}, '$', {_lit(skeleton_ddl(t))})"


def _fits_sql(x: str, t, depth: int) -> str:
    """SQL: whether a present skeleton value ``x`` fits ``t``."""
    if isinstance(t, Struct):
        parts = []
        for f in t.fields:
            fx = f"{x}.{quote(f.json_key)}"
            if _deferred(f):
                # bind the cast once: exists(array(v), s -> ...) evaluates v one time
                sv = f"s{depth}_{len(parts)}"
                fit = (
                    f"exists(array({_deferred_cast(fx, f.type)}), "
                    f"{sv} -> {sv} IS NOT NULL AND {_fits_sql(sv, f.type, depth + 1)})"
                )
                parts.append(f"(NOT ({fx} IS NOT NULL AND NOT is_variant_null({fx})) OR {fit})")
                continue
            if f.required and _is_scalar(f.type):
                # a scalar test is false on JSON null (type VOID) and null when
                # absent, which the caller's coalesce turns into false
                parts.append(f"({_scalar_fits_sql(fx, f.type)})")
                continue
            present = _present_sql(fx, f.type)
            inner = _fits_sql(fx, f.type, depth)
            if f.required:
                parts.append(f"({present} AND {inner})")
            else:
                parts.append(f"(NOT {present} OR {inner})")
        return "(" + " AND ".join(parts or ["true"]) + ")"
    if isinstance(t, Arr):
        el = f"el{depth}"
        if _is_scalar(t.elem):
            body = _scalar_fits_sql(el, t.elem)
        else:
            body = f"{_present_sql(el, t.elem)} AND {_fits_sql(el, t.elem, depth + 1)}"
        return f"forall({x}, {el} -> {body})"
    return _scalar_fits_sql(x, t)


def _typed_sql(x: str, t, depth: int) -> str:
    """SQL: typed value of a skeleton value ``x`` that fits ``t``."""
    if isinstance(t, Struct):
        members = []
        for n, f in enumerate(t.fields):
            fx = f"{x}.{quote(f.json_key)}"
            if _deferred(f):
                sv = f"s{depth}_{n}"
                value = (
                    f"CASE WHEN {fx} IS NOT NULL AND NOT is_variant_null({fx}) THEN "
                    f"element_at(transform(array({_deferred_cast(fx, f.type)}), "
                    f"{sv} -> {_typed_sql(sv, f.type, depth + 1)}), 1) END"
                )
            else:
                value = _typed_sql(fx, f.type, depth)
            members.append(f"{_lit(f.name)}, {value}")
        return f"CASE WHEN {x} IS NOT NULL THEN named_struct({', '.join(members)}) END"
    if isinstance(t, Arr):
        el = f"el{depth}"
        return f"transform({x}, {el} -> {_typed_sql(el, t.elem, depth + 1)})"
    return f"CASE WHEN NOT is_variant_null({x}) THEN {_scalar_value_sql(x, t)} END"


def fits_skeleton_sql(sk: str, t) -> str:
    return f"coalesce({sk} IS NOT NULL AND {_fits_sql(sk, t, 0)}, false)"


def fits_skeleton(sk: str, t) -> Column:
    """Whether a skeleton (SQL expression ``sk``, e.g. a quoted column) fits ``t``; never null."""
    return F.expr(fits_skeleton_sql(sk, t))


def typed_skeleton(sk: str, t) -> Column:
    """Typed value (field names, Spark types) of a skeleton that fits ``t``."""
    return F.expr(_typed_sql(sk, t, 0))


def typed_value(v: str, t) -> Column:
    """Typed value of a VARIANT SQL expression ``v``; for structs and arrays it is cast first."""
    if _is_scalar(t):
        return F.expr(f"CASE WHEN NOT is_variant_null({v}) THEN {_scalar_value_sql(v, t)} END")
    sk = f"try_variant_get({v}, '$', {_lit(skeleton_ddl(t))})"
    return F.expr(_typed_sql(sk, t, 0))


def with_fit(df, value: str, spec, fit: str, skel: str | None = None, only_if=None):
    """Add boolean column ``fit`` (does VARIANT column ``value`` fit ``spec``?).

    The skeleton is materialised as its own column (``skel``, dropped unless
    named) so the native cast runs once per row; the predicate then reads
    plain struct fields.  ``only_if`` (a Column) limits the cast to rows that
    need it.
    """
    from railfeed.functions.plan_tools import with_materialized

    sk = skel or f"__skel_{fit}"
    cast = skeleton(F.col(value), spec)
    if only_if is not None:
        cast = F.when(only_if, cast)
    out = with_materialized(df, sk, cast)
    out = with_materialized(out, fit, fits_skeleton(quote(sk), spec))
    return out if skel else out.drop(sk)


def english(t, replace=None):
    """The same shape read by field names instead of foreign keys.

    ``replace`` maps a field name path (``"disruption.type"``) to another spec.
    """
    replace = replace or {}

    def walk(spec, prefix):
        if isinstance(spec, Struct):
            fields = []
            for f in spec.fields:
                path = f"{prefix}{f.name}"
                ft = replace.get(path, walk(f.type, path + "."))
                fields.append(Fld(f.name, ft, f.required))
            return Struct(spec.name, tuple(fields))
        if isinstance(spec, Arr):
            return Arr(walk(spec.elem, prefix))
        return spec

    return walk(t, "")

