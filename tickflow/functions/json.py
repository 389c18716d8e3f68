"""JSON decoding with Spark's variant type.

A frame or record is parsed once into a variant; fields are then read by
exact, case-sensitive path, which keeps ``b`` and ``B`` apart without touching
``spark.sql.caseSensitive``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number spelled as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def with_parsed(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``, the variant of a JSON text; null when it is not JSON.

    The text is parsed once, as the first element of an array that ends in the
    text's own hash: text after the value, which the parser would ignore, then
    keeps the hash from its place.  Of repeated keys the last counts, which the
    session's ``spark.sql.variant.allowDuplicateKeys`` is switched on for.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    closed = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))
    parsed = materialize(df, _closed=F.try_parse_json(closed))
    whole = F.try_variant_get("_closed", "$[1]", "bigint") == mark
    value = F.when(whole, F.try_variant_get("_closed", "$[0]", "variant"))
    return materialize(parsed, **{name: value}).drop("_closed")


def field(v: Column, name: str) -> Column:
    """The variant value of top-level key ``name``; null when absent."""
    return F.try_variant_get(v, _path(name), "variant")


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def kind_of(v: Column) -> Column:
    """Type name of a variant value: OBJECT<..>, ARRAY<..>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN or VOID (JSON null); null for SQL null."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object.  A cast to a map of variants
    looks at the top level only, unlike a schema of the whole value."""
    return v.try_cast("map<string,variant>").isNotNull()


def is_json_null(v: Column) -> Column:
    """True for an absent field or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def unwrap(message: Column) -> Column:
    """The payload: the value under ``data`` when the message is an object
    holding that key (even when its value is null), else the message."""
    data = field(message, "data")
    has_data = is_object(message) & data.isNotNull()
    return F.when(has_data, data).otherwise(message)


def as_long(v: Column, name: str) -> Column:
    """Top-level field as a 64-bit integer; null when absent, null or not
    convertible."""
    return F.try_variant_get(v, _path(name), "bigint")


def as_string(v: Column, name: str) -> Column:
    """Top-level string field, kept exactly; null when absent or null."""
    return F.try_variant_get(v, _path(name), "string")


def as_double(v: Column, name: str) -> Column:
    """Top-level field as a double, read as the record's JSON number."""
    return F.try_variant_get(v, _path(name), "double")


def as_decimal(v: Column, name: str, dtype: str = "decimal(38,18)") -> Column:
    """Top-level field as an exact decimal.  Plain JSON numbers are held
    exactly by the variant, so no binary rounding happens; out-of-range
    values give null."""
    return F.try_variant_get(v, _path(name), dtype)


def number_text(v: Column, name: str) -> Column:
    """The field's number as text when it is a JSON number or a string that
    spells a decimal number (or the string 'NaN'); null otherwise."""
    value = field(v, name)
    kind = kind_of(value)
    text = F.try_variant_get(value, "$", "string")
    numeric_kind = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    string_number = (kind == "STRING") & (text.rlike(DECIMAL_TEXT) | (text == "NaN"))
    return F.when(numeric_kind | string_number, text)


def lenient_double(v: Column, name: str) -> Column:
    """A JSON number or a decimal string as a double ('NaN' gives NaN);
    null when absent, null, empty or otherwise not numeric."""
    return number_text(v, name).try_cast("double")


def lenient_decimal(v: Column, name: str) -> Column:
    """A JSON number or decimal string as DECIMAL(38,18), rounded half up
    from the spelled value; null when not numeric, NaN or too large."""
    value = field(v, name)
    kind = kind_of(value)
    exact = F.try_variant_get(value, "$", "decimal(38,18)")
    text = F.try_variant_get(value, "$", "string")
    from_text = text.try_cast("decimal(38,18)")
    return (
        F.when(kind == "STRING", F.when(text.rlike(DECIMAL_TEXT), from_text))
        .when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), exact)
    )


def truthy(v: Column, name: str) -> Column:
    """Truth value of a field as a dynamic language reads it: absent, null,
    false, zero, the empty string, the empty array and the empty object are
    false; anything else, the string "false" included, is true."""
    value = field(v, name)
    kind = kind_of(value)
    as_bool = F.try_variant_get(value, "$", "boolean")
    as_num = F.try_variant_get(value, "$", "double")
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(is_json_null(value), F.lit(False))
        .when(kind == "BOOLEAN", as_bool)
        .when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), as_num != 0)
        .when(kind == "STRING", F.length(as_text) > 0)
        .otherwise(~F.to_json(value).isin("[]", "{}"))
    )


def object_keys(v: Column) -> Column:
    """Code-point sorted top-level keys of an object variant, else null."""
    return F.when(is_object(v), F.array_sort(F.json_object_keys(F.to_json(v))))


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, computed once per row.

    The values come out of a one-row generator.  The optimizer neither
    pushes filters nor merges projections through a generator's output, so
    later expressions read the computed value instead of re-evaluating a
    costly expression (a JSON parse, a payload lookup) at every reference.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
