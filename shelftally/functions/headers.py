"""Normalize case, whitespace and accents in column headers."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import translate, upper

from shelftally.functions.cells import strip_whitespace

# Characters to replace in an upper-cased header, their replacements, and characters to remove.
REPLACED_CHARS = " ÁÉÍÓÚÇÃ"
REPLACEMENT_CHARS = "_AEIOUCA"
REMOVED_CHARS = "()"


def normalized_header(header: Column) -> Column:
    """The standard form of a header cell: ``Classificação PDV`` gives ``CLASSIFICACAO_PDV``."""
    return translate(
        upper(strip_whitespace(header)),
        REPLACED_CHARS + REMOVED_CHARS,
        REPLACEMENT_CHARS,
    )


def normalized_name(name: str) -> str:
    """Apply the :func:`normalized_header` rules to a column name known at planning time."""
    return (
        name.strip()
        .upper()
        .translate(str.maketrans(REPLACED_CHARS, REPLACEMENT_CHARS, REMOVED_CHARS))
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ``ValueError`` if the normalized names collide."""
    names = [normalized_name(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"Columns collide once normalized: {', '.join(collisions)}")
    return df.toDF(*names)
