"""Determine the outcome of classification service responses and extract their class ids.

Nearly every body is well-formed JSON that matches the expected schema and needs only one typed
parse. The rest are reparsed once per requested field, skipping all other fields so that they
cannot affect the result. Number length, string length and nesting depth are unlimited.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    get,
    lit,
    sort_array,
    when,
    xxhash64,
)

OK = "ok"
NOT_FOUND = "not_found"
FAILED = "failed"
RESPONSE_KINDS = (OK, NOT_FOUND, FAILED)

# Error substrings that the service, or a proxy in front of it, uses to report an unknown key.
NOT_FOUND_MARKERS = (":404", "public/404.html")

# Spark types of the response fields that contain class ids.
CLASS_FIELD_TYPES = {
    "direct_parent": "struct<chemont_id: string>",
    "superclass": "struct<chemont_id: string>",
    "alternative_parents": "array<struct<chemont_id: string>>",
}

# The only Spark JSON parser limit that cannot be raised: a body with a longer field name is
# treated as malformed.
MAX_NAME_LENGTH = 50_000

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_irregular",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# A typed parse coerces any JSON value to a string. Matches may originally have had another type.
_MAYBE_NON_STRING_PATTERN = r"(?m)^(?:[-0-9\[{]|true|false|null)"


def is_success(http_status: Column) -> Column:
    """Return whether the HTTP status is 2xx."""
    return http_status.between(200, 299)


def parse_body(body: Column, fields: Iterable[str]) -> Column:
    """Parse ``body`` for `is_well_formed` and `extract_class_ids`. Compute this once per row."""
    fields_ddl = "".join(f"{name}: {CLASS_FIELD_TYPES[name]}, " for name in fields)
    return from_json(
        concat(lit('{"_sealed":'), _sealed(body), lit("}")),
        f"_sealed array<struct<{fields_ddl}_seal: bigint>>, _irregular string",
        _STRICT_JSON,
    )


def is_well_formed(parsed: Column, body: Column) -> Column:
    """Return whether ``body`` is exactly one well-formed JSON value.

    ``parsed`` is the result of `parse_body` for ``body``. If that typed parse failed, the body is
    well-formed only if the parser can skip it both as a field value and as an array's content.
    """
    checksum = xxhash64(body)

    def can_be_skipped(opening: str, closing: str) -> Column:
        parts = (
            lit('{"_":' + opening),
            body,
            lit(closing + ',"_seal":'),
            checksum,
            lit("}"),
        )
        return from_json(concat(*parts), "_seal bigint", _STRICT_JSON)[
            "_seal"
        ].eqNullSafe(checksum)

    checksum_matches = get(parsed["_sealed"], 1)["_seal"].eqNullSafe(checksum)
    is_single_value = can_be_skipped("", "") & can_be_skipped("[", "]")
    return when(_is_parsed_cleanly(parsed), checksum_matches).otherwise(is_single_value)


def classify_response(
    http_status: Column, error_text: Column, well_formed: Column
) -> Column:
    """Return `OK` if usable, `NOT_FOUND` for an unknown key, otherwise `FAILED` (retryable)."""
    is_not_found = http_status == 404
    for marker in NOT_FOUND_MARKERS:
        is_not_found |= error_text.contains(marker)
    is_usable = when(is_success(http_status), well_formed)
    return when(is_usable, OK).when(is_not_found, NOT_FOUND).otherwise(FAILED)


def extract_class_ids(parsed: Column, body: Column, field: str) -> Column:
    """Extract the class id from ``field`` of a well-formed body, or all ids from an array field.

    Only JSON strings are valid ids, and only they can be cast from variant to binary. The whole
    array is null if any element lacks an id.
    """
    field_type = CLASS_FIELD_TYPES[field]
    is_array = field_type.startswith("array")

    def parse_field(id_type: str) -> Column:
        schema = f"{field} {field_type.replace('string', id_type)}, _irregular string"
        return from_json(body, schema, _STRICT_JSON)

    def may_be_non_string(ids: Column) -> Column:
        return (array_join(ids, "\n", "null") if is_array else ids).rlike(
            _MAYBE_NON_STRING_PATTERN
        )

    variants = parse_field("variant")[field]["chemont_id"]
    if is_array:
        ids = variants.try_cast("array<binary>").cast("array<string>")
        validated_ids = when(get(sort_array(ids), 0).isNotNull(), ids)
    else:
        validated_ids = variants.try_cast("binary").cast("string")
    parsed_ids = get(parsed["_sealed"], 0)[field]["chemont_id"]
    reparsed = parse_field("string")
    return (
        when(
            _is_parsed_cleanly(parsed)
            & ~may_be_non_string(parsed_ids).eqNullSafe(True),
            parsed_ids,
        )
        .when(~_is_parsed_cleanly(reparsed), None)
        .when(may_be_non_string(reparsed[field]["chemont_id"]), validated_ids)
        .otherwise(reparsed[field]["chemont_id"])
    )


def _sealed(body: Column) -> Column:
    """Wrap ``body`` in a JSON array, followed by its checksum as a sentinel.

    Spark's parsers ignore trailing content after the first JSON value. The checksum is the second
    element only if the body is exactly one value.
    """
    return concat(lit("["), body, lit(',{"_seal":'), xxhash64(body), lit("}]"))


def _is_parsed_cleanly(parsed: Column) -> Column:
    return parsed["_irregular"].isNull()
