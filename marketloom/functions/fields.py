"""SQL expressions that validate raw order file fields and parse them into their declared types.

These expressions never raise, even in ANSI mode: unparseable values become null.
"""

from marketloom.functions import literal
from marketloom.schema import INT, MONEY, TEXT, TIME, Field, Table

# Strings that represent null in spreadsheet and dataframe exports.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Timestamps outside this year range are treated as sentinel values, such as 9999-12-31.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def read_text(column: str) -> str:
    """Replace null tokens with null, leaving other strings unchanged."""
    return f"CASE WHEN {column} NOT IN ({', '.join(map(literal, NULL_TOKENS))}) THEN {column} END"


def _parse_decimal(column: str, data_type: str) -> str:
    return f"CASE WHEN {column} RLIKE {literal(NUMBER_PATTERN)} THEN try_cast({column} AS {data_type}) END"


def read_money(column: str) -> str:
    """Parse an amount without converting to float, rounding half away from zero to the cent."""
    return _parse_decimal(column, MONEY)


def read_int(column: str) -> str:
    """Parse a 32-bit integer via a decimal, so that ``40.0`` becomes 40 and ``12.5`` becomes 13."""
    return f"try_cast({_parse_decimal(column, 'decimal(10,0)')} AS int)"


def read_time(column: str) -> str:
    """Parse a valid, in-range ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    in_range = f"{column} >= '{FIRST_YEAR}' AND {column} < '{LAST_YEAR + 1}'"
    well_formed = f"{column} RLIKE {literal(TIME_PATTERN)}"
    return (
        f"CASE WHEN {in_range} AND {well_formed} THEN try_cast({column} AS {TIME}) END"
    )


_FIELD_PARSERS = {TEXT: read_text, INT: read_int, MONEY: read_money, TIME: read_time}


def parse_field(field: Field) -> str:
    """Parse the field's raw value into its declared type."""
    return _FIELD_PARSERS[field.data_type](field.name)


def is_blank(field: Field) -> str:
    """Return a predicate that is true when the field's raw value is null, empty or a null token."""
    return f"({read_text(field.name)} IS NULL)"


def build_field_rules(field: Field) -> dict[str, str]:
    """Map each of the field's validation rules to a failure condition that never evaluates to null."""
    rules = {}
    if field.data_type in (INT, MONEY):
        rules["bad_number"] = (
            f"(NOT {is_blank(field)} AND {parse_field(field)} IS NULL)"
        )
    if field.max_length:
        rules["too_long"] = (
            f"(NOT {is_blank(field)} AND length({field.name}) > {field.max_length})"
        )
    if field.required:
        rules["null_required"] = is_blank(field)
    return rules


def build_row_rules(table: Table) -> list[tuple[str, str, str]]:
    """Return ``(rule_name, column, condition)`` for every validation rule of a row, in reporting order."""
    return [
        (rule_name, field.name, build_field_rules(field)[rule_name])
        for rule_name in ("bad_number", "too_long", "null_required")
        for field in table.fields
        if rule_name in build_field_rules(field)
    ]
