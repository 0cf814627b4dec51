"""Parsing and formatting of human-readable numbers such as `1,234.50`, `-0.53%`, `12.34M` and `512 kB`."""

_DECIMAL_PATTERN = r"[+-]?\d+(\.\d+)?"

# Size units in powers of 1024. Sizes are formatted in the smallest unit that keeps the value below the threshold.
_SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
_SIZE_UNIT_THRESHOLD = 10240


def is_finite(number: str) -> str:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    return f"(abs({number}) < DOUBLE('Infinity'))"


def parse_decimal(text: str) -> str:
    """Parse a decimal with optional commas as thousands separators, returning null if invalid."""
    return _parse_plain_decimal(_clean_numeric_text(text))


def parse_percent(text: str) -> str:
    """Parse a percentage into percentage points, returning null if invalid."""
    return _parse_plain_decimal(f"replace({_clean_numeric_text(text)}, '%', '')")


def parse_volume(text: str) -> str:
    """Parse a decimal with an optional `M` (millions) or `K` (thousands) suffix, returning null if invalid."""
    cleaned = _clean_numeric_text(text)
    scientific = f"replace(replace({cleaned}, 'M', 'e6'), 'K', 'e3')"
    return rf"IF({cleaned} RLIKE r'\A{_DECIMAL_PATTERN}[MK]?\z', try_cast({scientific} AS DOUBLE), NULL)"


def format_size(size_bytes: str) -> str:
    """Format a byte count as an integer with a size unit."""
    cases = []
    for power, unit in enumerate(_SIZE_UNITS):
        scaled_size = f"BIGINT(round({size_bytes} / {1024**power}))"
        condition = (
            "true"
            if unit == _SIZE_UNITS[-1]
            else f"{scaled_size} < {_SIZE_UNIT_THRESHOLD}"
        )
        cases.append(f"WHEN {condition} THEN concat({scaled_size}, ' {unit}')")
    return f"CASE {' '.join(cases)} END"


def _clean_numeric_text(text: str) -> str:
    return f"replace(trim({text}), ',', '')"


def _parse_plain_decimal(text: str) -> str:
    return (
        rf"IF({text} RLIKE r'\A{_DECIMAL_PATTERN}\z', try_cast({text} AS DOUBLE), NULL)"
    )
