"""Tests for cell type casting and header normalization. All malformed values are synthetic."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelftally.functions import cells
from shelftally.functions.headers import (
    normalize_column_names,
    normalized_header,
    normalized_name,
)
from shelftally.functions.money import to_decimal, total
from tests.support.plain_cells import CONVERTERS

EXPECTED = {
    cells.INT: {
        "3.9": 3,
        "-3.9": -3,
        " 7\t": 7,
        " 7\n": 7,
        "+4": 4,
        "1e3": 1000,
        "25E-1": 2,
        ".9": 0,
        "2.": 2,
        "2.99999999999999999999999": 2,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": 0,
        "1e-999999999": 0,
        "1e999999999": 0,
        **dict.fromkeys(
            ("1,5", "abc", "inf", "1_000", "1d", "0x10", "٣", "\x017", "", None), 0
        ),
    },
    cells.MONEY: {
        "0.125": 0.12,
        "1.005": 1.0,
        "1.015": 1.01,
        "2.345": 2.35,
        " -1.5e2 ": -150.0,
        "9999999999999998": 9999999999999998.0,
        "1e16": 0.0,
        **dict.fromkeys(
            ("1,5", "R$ 3", "NaN", "-Infinity", "1f", "1e400", ".", "", None), 0.0
        ),
    },
    cells.TAX_ID: {
        "123": "00000000000123",
        "123456789012345": "123456789012345",
        **{cell: cell for cell in (" 123", "123\n", "123.0", "", None)},
    },
    cells.BARCODE: {
        "00123": "123",
        "000": "0",
        **{cell: cell for cell in ("0123 ", "0123\n", "012;034", "", None)},
    },
}

HEADERS = {
    "EAN Regular ": "EAN_REGULAR",
    " Classificação PDV\t": "CLASSIFICACAO_PDV",
    "100% do Ganho": "100%_DO_GANHO",
    "Valor (R$)": "VALOR_R$",
    "Mês  ref.": "MÊS__REF.",
}

_NUMBER_LIKE = st.one_of(
    st.text("0123456789.+-eE, \t\n d", max_size=8),
    st.from_regex(r"[+-]?[0-9]{0,20}\.?[0-9]{0,4}(e[+-]?[0-9])?", fullmatch=True),
)


def cast_cells(spark, raw_values, cell_types):
    rows = [(value,) * len(cell_types) for value in raw_values]
    df = spark.createDataFrame(
        rows, ", ".join(f"`{cell_type}` string" for cell_type in cell_types)
    )
    return cells.apply_types(
        df, {cell_type: cell_type for cell_type in cell_types}
    ).collect()


@pytest.mark.parametrize("kind", EXPECTED)
def test_casts_each_cell_type(spark, kind):
    results = [row[0] for row in cast_cells(spark, EXPECTED[kind], [kind])]
    assert dict(zip(EXPECTED[kind], results)) == EXPECTED[kind]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(_NUMBER_LIKE, min_size=100, max_size=100))
def test_casts_match_python_reference_implementation(spark, texts):
    expected = [
        tuple(convert(text) for convert in CONVERTERS.values()) for text in texts
    ]
    assert cast_cells(spark, texts, CONVERTERS) == expected


def test_numeric_columns_are_cast_to_plain_strings(spark):
    rows = [(2891000100103.0, 12), (1.5, None), (float("nan"), 0), (None, -1)]
    df = spark.createDataFrame(rows, "barcode double, id bigint")
    assert cells.apply_types(
        df, {"barcode": cells.TEXT, "id": cells.TAX_ID}
    ).collect() == [
        ("2891000100103", "00000000000012"),
        ("1.5", None),
        (None, "00000000000000"),
        (None, "-1"),
    ]


def test_casting_high_precision_decimals_preserves_cents(spark):
    df = spark.sql(
        "SELECT 27.75::DECIMAL(28, 2) AS amount, 12::DECIMAL(38, 18) AS code"
    )
    column_types = {"amount": cells.MONEY, "code": cells.TEXT}
    assert cells.apply_types(df, column_types).collect() == [(27.75, "12")]


@pytest.mark.parametrize(
    ("kinds", "warning"),
    [({"gone": cells.INT}, "gone is absent"), ({"a": "date"}, "unknown kind")],
)
def test_missing_columns_and_unknown_types_are_skipped_with_warning(
    spark, kinds, warning
):
    with pytest.warns(UserWarning, match=warning):
        assert cells.apply_types(spark.sql("SELECT '1.5' AS a"), kinds).collect() == [
            ("1.5",)
        ]


def test_money_sum_is_exact(spark):
    amounts_df = spark.range(1_000_000).select(lit(0.1).alias("amount"))
    assert amounts_df.agg(total(to_decimal("amount"))).first()[0] == 100_000


def test_header_normalization_matches_in_spark_and_python(spark):
    spark_headers = (
        spark.range(1)
        .select(*[normalized_header(lit(name)) for name in HEADERS])
        .first()
    )
    assert (
        list(spark_headers)
        == [normalized_name(name) for name in HEADERS]
        == list(HEADERS.values())
    )


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.range(1).select(*[lit(1).alias(name) for name in HEADERS])
    assert normalize_column_names(df).columns == list(HEADERS.values())
    with pytest.raises(ValueError, match="TIPO"):
        normalize_column_names(spark.sql("SELECT 1 AS Tipo, 2 AS `(tipo) `"))
