"""JSON text checks evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str((1 << 31) - 1)}


def is_single_json_value(c: Column) -> Column:
    """True when ``c`` is exactly one JSON value with only white space around it.

    Repeated object keys are allowed, and strings may be of any length. The text
    is read as the first element of an array whose second is the text's own
    MD5: whatever follows a value, closes the array early or adds elements
    leaves the digest out of its place. Null input gives null. ``get_json_object`` passes over the value without building it,
    but takes single quotes for double ones, so texts with a single quote are read strictly.
    """
    digest = F.md5(c)
    wrapped = F.concat(F.lit("["), c, F.lit(',"'), digest, F.lit('"]'))
    strict = F.exists(F.array(F.from_json(wrapped, "array<string>", STRICT)), lambda found: (F.size(found) == 2) & (F.get(found, 1) == digest))
    ok = F.when(F.contains(c, F.lit("'")), strict).otherwise(F.get_json_object(wrapped, "$[1]") == digest)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(ok, F.lit(False)))
