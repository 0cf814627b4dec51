"""Strict JSON parsing without type coercion."""

# Matches everything up to the next NaN outside a string literal.
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'

# Matches text that could be a serialised object, array, boolean or number.
_NON_STRING_PATTERN = r"\A([\[{]|(true|false|-?\d[\d.eE+-]*)\z)"

# Matches one token: a string (with its colon if it is a key), a bracket, a comma, or the text between them.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[\[\]{},]|[^"\[\]{},]++'

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'faulty')"


def parse_json_object(text: str, schema: str, nan_as: str | None = None) -> str:
    """Parse exactly one JSON object into the struct or map type `schema`, returning null for any other input.

    A field of the wrong type becomes null without affecting other fields. An unquoted `NaN` makes the input invalid
    unless `nan_as` supplies a replacement JSON value.

    `from_json` ignores anything after the first value, so the text is parsed inside a wrapper whose closing
    sentinel is reached only if there is no trailing content. The result is a single-row generator and must be
    selected as its own column. This stops Spark from re-parsing in every filter and projection that uses a field.
    """
    if nan_as is not None:
        text = f"IF(contains({text}, 'NaN'), regexp_replace({text}, r'{_UNQUOTED_NAN_PATTERN}', '$1 {nan_as}'), {text})"
    wrapped = f"""concat('{{"items":[', {text}, '],"closed":true}}')"""
    parsed = f"from_json({wrapped}, 'items ARRAY<{schema}>, closed BOOLEAN, faulty STRING', {_STRICT_JSON_OPTIONS})"
    # Spark tolerates malformed syntax inside a field just like a type mismatch, so revalidate corrupt records.
    reparsed = f"from_json(parsed.faulty, 'closed BOOLEAN', {_STRICT_JSON_OPTIONS})"
    is_well_formed = f"IF(parsed.faulty IS NULL, parsed.closed, {reparsed}.closed)"
    single_item = (
        f"IF({is_well_formed} AND size(parsed.items) = 1, get(parsed.items, 0), NULL)"
    )
    return f"explode(transform(array({parsed}), parsed -> {single_item}))"


def extract_string_field(value: str, text: str, key: str) -> str:
    """Return the parsed STRING field `value` if the top-level `key` in `text` holds a JSON string, otherwise null.

    Spark coerces any JSON type to text when reading a STRING field, so the few ambiguous values are re-parsed.
    """
    variant = f"from_json({text}, '{key} VARIANT').{key}"
    return (
        f"IF({value} RLIKE r'{_NON_STRING_PATTERN}', {json_string(variant)}, {value})"
    )


def json_string(variant: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS STRING), NULL)"


def json_integer(variant: str, data_type: str = "BIGINT") -> str:
    """Return the value if it is a JSON integer (no fraction or exponent) that fits `data_type`, otherwise null."""
    return f"IF(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS {data_type}), NULL)"


def json_number(variant: str) -> str:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return f"IF(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS DOUBLE))"


def to_json_line(struct: str) -> str:
    """Serialise a struct to one line of JSON, writing null fields as `null` instead of omitting them."""
    return f"to_json({struct}, map('ignoreNullFields', 'false'))"


def find_value_span(text: str, key: str) -> str:
    """Find the character span of a top-level key's value in a valid JSON object.

    Offsets are zero-based, with `start` inclusive and `end` exclusive. Both are 0 if the key is missing.
    """
    quoted_key = "left(token, length(token) - 1)"
    is_key = f"endswith(token, ':') AND from_json(concat('[', {quoted_key}, ']'), 'ARRAY<STRING>')[0] = {key}"
    next_state = f"""named_struct(
        'read', at.read + length(token),
        'depth', at.depth + CASE WHEN token IN ('{{', '[') THEN 1 WHEN token IN ('}}', ']') THEN -1 ELSE 0 END,
        'start', IF(at.depth = 1 AND at.start = 0 AND {is_key}, at.read + length(token), at.start),
        'end', IF(at.depth = 1 AND at.start > 0 AND token IN (',', '}}'), at.read, 0))"""
    tokens = f"regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0)"
    initial_state = "named_struct('read', 0, 'depth', 0, 'start', 0, 'end', 0)"
    return f"aggregate({tokens}, {initial_state}, (at, token) -> IF(at.end > 0, at, {next_state}))"
