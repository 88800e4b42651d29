"""Lenient type coercion for spreadsheet cells.

Cells may contain arbitrary text. Coercion never fails or drops rows: unparseable numbers become 0,
and keys that are not all digits are left unchanged.
"""

import warnings
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnan, regexp_replace, when
from pyspark.sql.types import DataType, FractionalType, StringType

TEXT = "text"
INT = "int"
MONEY = "money"
TAX_ID = "tax_id"
BARCODE = "barcode"

TAX_ID_DIGITS = 14

# Sign, digits with an optional decimal point, and exponent. Spark casts also accept "1d" and "inf".
_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
# Excludes huge negative exponents: a decimal cast would expand every zero of 1e-999999999.
_DECIMAL_NUMBER_PATTERN = r"^(?![^eE]*+[eE]-0*+[0-9]{5})" + _NUMBER_PATTERN
# Truncates after the first decimal place, since a decimal cast could round further digits up.
_SHORTENED_NUMBER_PATTERN = r"(?U)\S+[eE]\S+|[+-]?[0-9]*\.?[0-9]"


def quoted(name: str) -> str:
    """Backtick-quote a column name so that any characters are safe in SQL and ``select``."""
    return "`" + name.replace("`", "``") + "`"


def strip_whitespace(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def is_digit_string(name: str, min_digits: int = 1, most: int | None = None) -> Column:
    """Check that a cell consists of ``min_digits`` to ``most`` ASCII digits; null if it is null."""
    return F.col(quoted(name)).rlike(rf"^[0-9]{{{min_digits},{most or ''}}}\z")


def is_valid_tax_id(name: str) -> Column:
    """Check that a normalized tax id is well formed."""
    return is_digit_string(name, TAX_ID_DIGITS, TAX_ID_DIGITS)


def _number_sql(name: str) -> str:
    col = quoted(name)
    return rf"""CAST(CASE
        WHEN {col} RLIKE r'^-?[0-9]++\.?[0-9]*+\z' THEN {col}
        WHEN {col} RLIKE r'{_NUMBER_PATTERN}' THEN regexp_extract({col}, r'{_NUMBER_PATTERN}')
    END AS DOUBLE)"""


def _int_sql(name: str) -> str:
    col = quoted(name)
    decimal_sql = f"try_cast(regexp_extract({col}, r'{_SHORTENED_NUMBER_PATTERN}', 0) AS DECIMAL(38, 19))"
    return rf"""CASE
        WHEN {col} RLIKE r'^-?[0-9]{{1,18}}\z' THEN CAST({col} AS BIGINT)
        WHEN {col} RLIKE r'{_DECIMAL_NUMBER_PATTERN}' THEN try_cast({decimal_sql} AS BIGINT)
    END"""


def _money_sql(name: str) -> str:
    cents_sql = f"try_cast(rint({_number_sql(name)} * 100) AS BIGINT)"
    return f"CAST(try_cast({cents_sql} AS DECIMAL(18, 0)) AS BIGINT) / 100"


def parse_number(name: str) -> Column:
    """Parse a cell as a double, returning null if it is not numeric."""
    return expr(_number_sql(name))


def read_int(name: str) -> Column:
    """Parse a cell as a bigint, truncating toward zero; null if unparseable or out of range."""
    return expr(
        f"coalesce({_int_sql(name)}, IF(abs({_number_sql(name)}) < 1, 0, NULL))"
    )


def read_money(name: str) -> Column:
    """Parse an amount, rounding half to even to the cent; null if unparseable or 10^16 or larger.

    Rounding is applied to the double, so 1.015, which is stored just below the midpoint, becomes
    1.01.
    """
    return expr(_money_sql(name))


def as_int(name: str) -> Column:
    """Parse a cell like :func:`read_int`, returning 0 instead of null."""
    return expr(f"coalesce({_int_sql(name)}, 0L)")


def as_money(name: str) -> Column:
    """Parse a cell like :func:`read_money`, returning 0 instead of null."""
    return expr(f"coalesce({_money_sql(name)}, 0D)")


def as_tax_id(name: str) -> Column:
    """Left-pad an all-digit tax id to restore the leading zeros lost in numeric cells."""
    col = quoted(name)
    needs_padding = (
        rf"octet_length({col}) < {TAX_ID_DIGITS} AND {col} RLIKE r'^[0-9]+\z'"
    )
    return expr(f"IF({needs_padding}, lpad({col}, {TAX_ID_DIGITS}, '0'), {col})")


def as_barcode(name: str) -> Column:
    """Strip leading zeros from an all-digit barcode so that text and numeric cells match."""
    col = quoted(name)
    unpadded_sql = rf"regexp_replace({col}, r'^(?=[0-9]++\z)0+(?=.)', '')"
    return expr(f"IF(startswith({col}, '0'), {unpadded_sql}, {col})")


def as_text(name: str, data_type: DataType) -> Column:
    """Cast any column to string, formatting whole numbers without a ``.0`` or an exponent."""
    value = F.col(quoted(name))
    if not isinstance(data_type, FractionalType):
        return value.cast("string")
    integer_value = when(value % 1 == 0, value.try_cast("decimal(38,0)"))
    return coalesce(
        integer_value.cast("string"), when(~isnan(value), value.cast("string"))
    )


CONVERSIONS: dict[str, Callable[[str], Column]] = {
    INT: as_int,
    MONEY: as_money,
    TAX_ID: as_tax_id,
    BARCODE: as_barcode,
}


def cast_columns_to_text(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast any non-string columns named in ``columns`` to string."""
    casts = {
        field.name: as_text(field.name, field.dataType)
        for field in df.schema
        if field.name in columns and not isinstance(field.dataType, StringType)
    }
    return df.withColumns(casts) if casts else df


def apply_types(df: DataFrame, cell_types: Mapping[str, str]) -> DataFrame:
    """Coerce columns to their cell types; skip missing columns and unknown types with a warning."""
    existing_columns = set(df.columns)
    valid_types = {}
    for name, cell_type in cell_types.items():
        if name not in existing_columns:
            warnings.warn(f"Column {name} is absent and was skipped", stacklevel=2)
        elif cell_type != TEXT and cell_type not in CONVERSIONS:
            warnings.warn(
                f"Column {name} has unknown kind {cell_type} and was skipped",
                stacklevel=2,
            )
        else:
            valid_types[name] = cell_type
    casts = {
        name: CONVERSIONS[cell_type](name)
        for name, cell_type in valid_types.items()
        if cell_type != TEXT
    }
    return cast_columns_to_text(df, valid_types).withColumns(casts)
