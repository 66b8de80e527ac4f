"""SQL expressions for strict CSV field parsing. Values that don't match the expected type become null."""

# Matches a quoted field (with quotes escaped by doubling), or anything up to the next comma.
_FIELD_PATTERN = r'( *+"(?:[^"]++|"")*+" *+|[^,]*+),'

# A number format with enough decimal places for the smallest double.
_FULL_PRECISION_FORMAT = "'0.0' || repeat('#', 339)"


def split_line(line: str) -> str:
    """Split an RFC 4180 record with any number of columns into raw fields."""
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}', 1)"
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ',', -1))"""


def unquote(raw_field: str) -> str:
    """Strip surrounding spaces and quotes from a raw field, unescaping doubled quotes if it was quoted."""
    trimmed = f"trim({raw_field})"
    unescaped = f"""replace(substr({trimmed}, 2, length({trimmed}) - 2), '""', '"')"""
    return f"""IF({trimmed} LIKE '"%"', trim({unescaped}), {trimmed})"""


def header_names(line: str) -> str:
    """Extract the column names from a header line."""
    return f"transform({split_line(line)}, raw -> {unquote('raw')})"


def parse_id(text: str) -> str:
    """Parse digits as a BIGINT. A trailing '.0' is accepted because spreadsheets often append it."""
    return rf"try_cast(nullif(regexp_extract({text}, r'\A([0-9]+)(\.0)?\z', 1), '') AS BIGINT)"


def parse_number(text: str) -> str:
    """Parse a plain decimal number, rejecting exponents, units and decimal commas."""
    return rf"IF({text} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z', CAST({text} AS DOUBLE), NULL)"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    date_pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"IF({text} RLIKE r'{date_pattern}', try_cast({text} AS DATE), NULL)"


def parse_text(text: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def format_decimal(number: str) -> str:
    """Format a double at full precision without scientific notation, for readability and for `parse_number`."""
    return f"IF(contains(string({number}), 'E'), format_number({number}, {_FULL_PRECISION_FORMAT}), string({number}))"
