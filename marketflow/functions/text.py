"""String helpers for line-delimited files and generated SQL."""


def replace_newlines(text: str) -> str:
    """Replace each carriage return and line feed with a space."""
    return rf"replace(replace({text}, '\r', ' '), '\n', ' ')"


def quoted_name(name: str) -> str:
    """Escape and quote a column name for use as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote a string for use as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
