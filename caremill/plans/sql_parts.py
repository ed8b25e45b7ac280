"""DuckDB SQL expression builders shared by the ``plain_sql`` modules."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def strip_whitespace_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalize_code_sql(code: str) -> str:
    return f"upper({strip_whitespace_sql(code)})"


def segment(index: int) -> str:
    return f"string_split(doc_path, '/')[{index + 1}]"


def distinct_list(column: str, separator: str) -> str:
    return f"string_agg(DISTINCT {column}, '{separator}' ORDER BY {column})"


def percent(numerator: str, denominator: str) -> str:
    return f"floor({numerator} * 10000 / {denominator} + 0.5) / 100"


def typed(text: str, sql_type: str) -> str:
    """Build SQL casting ``text`` to BIGINT, DOUBLE or DATE, or NULL if not strictly formatted."""
    patterns = {
        "BIGINT": r"[+-]?\d+",
        "DOUBLE": r"[+-]?\d+(\.\d+)?",
        "DATE": r"\d{4}-\d\d-\d\d",
    }
    return f"if(regexp_full_match({text}, '{patterns[sql_type]}'), try_cast({text} AS {sql_type}), NULL)"


def edit_distance(a: str, b: str) -> str:
    """Build SQL for the Levenshtein distance in characters.

    DuckDB counts bytes, so multibyte characters are first mapped to single-byte control codes.
    """
    multibyte = rf"regexp_replace({a} || {b}, '[\x00-\x7f]', '', 'g')"
    control_codes = f"decode(unhex('{bytes(range(14, 32)).hex()}'))"
    distinct_chars = (
        f"array_to_string(list_distinct(string_split({multibyte}, '')), '')"
    )
    return f"""if(strlen({a} || {b}) = length({a} || {b}), levenshtein({a}, {b}), levenshtein(
        translate({a}, {distinct_chars}, {control_codes}), translate({b}, {distinct_chars}, {control_codes})))"""


def similarity(reference_name: str, input_name: str) -> str:
    return f"1 - {edit_distance(reference_name, input_name)} / greatest(length({reference_name}), 1)"


def upload_lines(condition: str) -> str:
    """Build SQL that splits the uploads matching ``condition`` into lines, numbered from 1."""
    return rf"""
    SELECT file_id, file_name, arrived_at, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_number
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS lines
          FROM inbox_files WHERE {condition})
    """
