"""Strict parsing of JSON objects stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName

# Add a string field with this name to a struct schema to detect malformed JSON and type mismatches.
CORRUPT_RECORD_FIELD = "_misfit"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}


def parse_object(text: ColumnOrName, schema: str) -> Column:
    """Apply ``from_json``, requiring exactly one standard JSON object with no trailing content.

    Spark stops reading at the object's closing brace and would accept ``{...}{...}``. There is no
    trailing content if the first closing brace is the last character. Otherwise, the text is a
    single value only if it parses inside an array both alone and followed by another element.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    is_flat = F.instr(text, "}") == F.length(text)
    is_single_value = is_flat | (
        (wrapped_array_length("]") == 1) & (wrapped_array_length(",0]") == 2)
    )
    return F.when(is_single_value, F.from_json(text, schema, _STRICT_JSON_OPTIONS))
