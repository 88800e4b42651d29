"""Test each job's handling of ties, nulls and boundary values against hand-calculated results.

Each case starts from the example tables and overrides some of them. All rows are synthetic.
"""

from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from shelftally.jobs import JOBS
from tests.support.background import ahead_of_time, get_selected_cases
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import (
    make_example_rows,
    make_rows_with_ids,
    make_sales_line,
    write_tables,
)

Y, N = "SIM", "NAO"
MAX_BIGINT = 2**63 - 1
INVOICED_HC_FILTER = "bu = 'HC' AND tipo_vlr = 'FATURAMENTO'"
SOLD_HC_FILTER = "bu = 'HC' AND tipo_vlr = 'VENDA'"


@dataclass
class Case:
    expected: list[tuple]
    tables: dict[str, list[dict]] = field(default_factory=dict)
    where: str = "true"
    columns: tuple[str, ...] = ("*",)
    options: dict = field(default_factory=dict)


def sales(*lines: tuple) -> dict:
    """Build the sales table from ``(month, store, barcode, sold[, invoiced[, units]])`` tuples.

    Each tuple may end with a dict of column overrides.
    """
    rows = []
    for line_id, line in enumerate(lines, start=1):
        overrides = line[-1] if isinstance(line[-1], dict) else {}
        rows.append(
            make_sales_line(line_id, *line[: len(line) - bool(overrides)], **overrides)
        )
    return {"sellout_lines": rows}


def table(name: str, *rows: tuple) -> dict:
    return {name: make_rows_with_ids(name, list(rows))}


def make_store_editions(*rows: tuple) -> dict:
    edition_rows = make_rows_with_ids("store_editions", [row[1:] for row in rows])
    return {
        "store_editions": [
            row | {"edition_date": r[0]} for row, r in zip(edition_rows, rows)
        ]
    }


def make_seller_fields(seller: str | None, supervisor: str | None = None) -> dict:
    return {"codigo_rca": seller, "codigo_supervisor": supervisor}


def make_code_field(product_code: int) -> dict:
    return {"codigo": str(product_code)}


JAN, FEB, MAR, APR = (date(2026, month, 1) for month in (1, 2, 3, 4))
AUDIT_SAMPLE_IDS = sorted(
    range(1, 61), key=lambda row_id: sha256(str(row_id).encode()).digest()
)[:50]
STEADY_SALES = sales(
    *[(month, "C1", "E1", 100) for month in (202512, 202601, 202603)],
    (202602, "C1", "E1", 99.99),
    (202602, "C5", "E1", 900),
)

CASES = {
    "expand_store_bus": Case(
        [
            ("C1", "HC", "C1"),
            ("C2", "FR", "R1"),
            ("C2", "BW", "R1"),
            ("C2", "PC", "R1"),
        ],
        table(
            "store_registry",
            ("C1", None, "1", "2", "X"),
            ("C1", "R9", "1", "1", "1"),
            (None, "R9", "1"),
            ("C2", "R1", "0", "1", " 1.0"),
        ),
        columns=("cnpj", "bu", "chain_id"),
    ),
    "reconciliation_flag_summary": Case(
        [
            (Y, Y, N, N, "HC", 3, 3, 1, 1000, 970),
            (Y, Y, N, N, "FR", 1, 1, 1, 0, 55),
            (N, Y, N, N, None, 1, 1, 1, 10, 10),
            (Y, Y, Y, N, "HC", 2, 1, 1, 100, 90),
            (Y, Y, Y, N, "PC", 1, 1, 1, 20, 20),
            (Y, N, Y, Y, "BW", 1, 0, 1, 0, 0),
            (None, None, N, Y, None, 1, 1, 0, 0, 0),
        ]
    ),
    "audit_sample": Case(
        [
            *((row_id, 60, 1.2) for row_id in AUDIT_SAMPLE_IDS),
            *((row_id, 3, 1.0) for row_id in (61, 63, 64)),
            (62, 1, 1.0),
            *((row_id, 3, 1.0) for row_id in (65, 66, 67)),
        ],
        sales(*[(202601, "C1", "E1", 1)] * 60),
        columns=("id", "stratum_rows", "sample_weight"),
    ),
    "coercion_loss_audit": Case(
        [
            ("vlr_venda", "missing", 1, None),
            ("vlr_venda", "unreadable", 4, "1,5"),
            ("vlr_venda", "altered", 1, "1.015"),
            ("vlr_venda", "clean", 2, " 2 "),
        ],
        sales(
            *[
                (202601, "C1", "E1", cell, 0)
                for cell in (None, "1,5", "1,5", "", "1e16", "1.015", "1.50", " 2 ")
            ]
        ),
        "column_name = 'vlr_venda'",
        ("column_name", "outcome", "cell_count", "commonest_cell"),
    ),
    "duplicate_key_inflation": Case(
        [
            ("product_catalog", "E1", 3, 2, 5, 10, 2120),
            ("product_catalog", None, 2, 1, 0, 0, 0),
        ],
        table(
            "product_catalog",
            ("E1", "a"),
            ("E1", "a"),
            ("E1", "b"),
            (None,),
            (None,),
            ("E2",),
        ),
    ),
    "repair_join_keys": Case(
        [("cnpj", "1-2.0", "0.12", 2, 3), ("ean_regular", " 077", "77", 2, 5)],
        table("store_registry", ("0.12",), ("12",))
        | table("product_catalog", ("77",))
        | sales(
            (202601, "1-2.0", " 077", 1),
            (202613, "1-2.0", "77", 2),
            (202601, "12", " 077", 4),
            (202601, "1 2", "-", 8),
        ),
    ),
    "suggest_store_matches": Case(
        [
            ("00000000000021", "00000000000012", "swapped", 13, 2, 2),
            ("00000000000021", "00000000000020", "replaced", 14, 2, 2),
        ],
        table("store_registry", ("12",), ("12",), ("20",), ("102",))
        | sales(
            *[(202601, buyer, "E1", 1) for buyer in ("21", "021", "20", "777", " 13")]
        ),
    ),
    "product_code_conflicts": Case(
        [
            (1, "9", 1, 2, 2, False, True),
            (1, "10", 1, 2, 1, True, False),
            (2, "9", 2, 1, 2, True, True),
        ],
        table("product_catalog", ("09",))
        | sales(
            *[
                (202601, "C1", barcode, 1, make_code_field(product_code))
                for product_code, barcode in zip(
                    (1, 1, 2, 2, 0, 3, 3), "9 10 9 9 10 5 x".split()
                )
            ]
        ),
    ),
    "unlisted_barcodes": Case(
        [(" E1", 1, 0, 5, None, None, 1), ("X", 3, 2, 5, 202602, 4, 2)],
        sales(
            (202602, "C1", "X", 7, make_code_field(9)),
            (202601, "C2", "X", -2, make_code_field(4)),
            (202699, "C2", "X", 0),
            (202600, None, " E1", 5),
            (202601, "C1", None, 50),
        ),
    ),
    "unregistered_buyers": Case(
        [
            ("X", 3, 9, 4, "late", 1),
            ("A", 1, 100, 0, None, 2),
            ("B", 1, 200, 0, None, 3),
        ],
        sales(
            (
                202601,
                "X",
                "E1",
                5,
                make_seller_fields("late") | {"received_at": datetime(2026, 3, 2)},
            ),
            (202613, "X", "E2", -1, make_seller_fields("early")),
            (202601, "X", "E9", 5, {"received_at": datetime(2026, 3, 3)}),
            (202601, "B", None, 200),
            (202601, "A", "E9", 100),
            (202601, None, "E1", 1),
        ),
    ),
    "unsold_products": Case(
        [
            ("E2", "FR", "Maionese", "stopped", 202511, 2),
            ("E3", "BW", "Shampoo", "never_sold", None, None),
            ("E4", "PC", "Deo", "never_sold", None, None),
        ],
        sales(
            (202512, None, "E1", 0),
            (202511, "C1", "E2", 1),
            (202613, "C1", "E3", 1),
            (202601, "C9", "E9", 1),
        ),
    ),
    "idle_stores": Case(
        [("C1", "stopped", 202511, 7), ("C5", "never_bought", None, 0)],
        sales(
            (202511, "C1", "E1", 7), (202512, "C2", "E1", -1), (202601, "C3", "E1", 0)
        ),
        "bu = 'HC'",
        ("cnpj", "status", "last_month", "past_faturamento"),
    ),
    "unpivot_values": Case(
        [
            (5, "VENDA", "C1", "FR", 2026, 1, 0),
            (5, "FATURAMENTO", "C1", "FR", 2026, 1, 55),
        ],
        where="line_id IN (5, 6, 7)",
    ),
    "revenue_exclusion_bridge": Case(
        [
            (0, 0, "bad_month", 1, 1, 1),
            (2026, 1, "unlisted_product", 1, 2, 2),
            (2026, 1, "unregistered_store", 1, 4, 4),
            (2026, 1, "bu_not_enrolled", 1, 8, 8),
            (2026, 1, "programme", 1, 16, 15),
        ],
        sales(
            (202613, None, None, 1),
            (202601, None, None, 2),
            (202601, None, "E1", 4),
            (202601, "C4", "E1", 8),
            (202601, "C5", "E1", 16, 15),
        ),
    ),
    "revenue_ytd": Case(
        [(12, 60, 60), (1, 0, 0), (2, 9, 9), (3, -2, 7)],
        sales(
            (202512, "C1", "E1", 60), (202602, "C5", "E1", 9), (202603, "C1", "E1", -2)
        ),
        SOLD_HC_FILTER,
        ("mes_num", "valor", "valor_ytd"),
    ),
    "wholesale_revenue_split": Case(
        [
            ("HC", 2026, 1, "VENDA", 40, 30, 10, 0.75, 1, 1),
            ("HC", 2026, 2, "VENDA", 0, 5, -5, None, 1, 1),
        ],
        table("store_registry", ("W", None, "1", "", "", "ATACADO"), ("R", None, "1"))
        | sales(
            *[(202601, "W", "E1", 15)] * 2,
            (202601, "R", "E1", 10),
            (202602, "W", "E1", 5),
            (202602, "R", "E1", -5),
        ),
        SOLD_HC_FILTER,
    ),
    "rolling_bimester": Case(
        [(12, 60, 60, 0), (1, 40, 100, 1), (2, 0, 40, 0)],
        where=SOLD_HC_FILTER,
        columns=("mes_num", "valor_mes", "valor", "positivado"),
    ),
    "item_activation": Case(
        [
            ("C3", "E1", 2025, 12, "HC", 2, 0, 2, 0),
            ("C3", "E1", 2026, 1, "HC", 1, 0, 3, 1),
            ("C1", "E1", 2026, 1, "HC", 3, 1, 3, 1),
            ("C2", "E1", 2026, 1, "HC", 1, 0, 1, 0),
            ("C1", "E2", 2026, 1, "FR", 5, 1, 5, 1),
        ]
    ),
    "weighted_coverage": Case(
        [(12, 0, 0), (1, 1, 1), (2, 0, 0)],
        where=SOLD_HC_FILTER,
        columns=("mes_num", "buying_chains", "activated_chains"),
    ),
    "numeric_coverage": Case(
        [(12, 1, 1, 1), (1, 0, 1, 1), (2, 0, 0, 1), (3, 0, 1, 1)],
        sales(
            (202512, "C3", "E1", 100),
            (202602, "C3", "E1", 99.99),
            (202603, "C3", "E1", 0.01),
        ),
        INVOICED_HC_FILTER,
        ("mes_num", "activated_month", "activated_bimester", "enrolled_stores"),
    ),
    "coverage_rule_variants": Case(
        [
            *[("chain", 0, 1, 1), ("chain", 50, 1, 1), ("chain", 100, 1, 1)],
            *[("chain", 150, 1, 0), ("chain", 200, 0, 0)],
            *[("store", 0, 2, 2), ("store", 50, 2, 1), ("store", 100, 1, 0)],
            *[("store", 150, 0, 0), ("store", 200, 0, 0)],
        ],
        sales(
            (202601, "C1", "E1", 100),
            (202601, "C2", "E1", 50),
            (202601, "C3", "E1", 500),
        ),
        SOLD_HC_FILTER,
        ("counting_unit", "minimum_pct", "at_least", "strictly_above"),
    ),
    "weighted_assortment": Case(
        [("HC", 2026, 1, 1, 1), ("HC", 2026, 2, 0, 0)],
        table(
            "product_catalog",
            ("E1", "a", "HC"),
            ("Alt", "a", "HC"),
            ("Other", "a", "HC"),
        )
        | table("focus_products", ("FR", "E2", "Alt"), ("FR", " E1", "Alt "))
        | sales(
            (202601, "C1", "E1", 0, 0, 2),
            (202601, "C2", "Alt", 0, 0, 1),
            (202601, "C1", "Other", 0, 0, 9),
            (202602, "C1", "E1", 0, 0, 3),
            (202602, "C2", "E1", 0, 0, -1),
        ),
        "bu = 'HC'",
    ),
    "numeric_assortment": Case(
        [("HC", 2025, 12, 0, 0), ("HC", 2026, 1, 1, 1), ("HC", 2026, 2, 0, 0)],
        table(
            "product_catalog",
            ("A", "Sabao", "HC"),
            ("B", "Sabao ", "HC"),
            ("C", "sabao", "HC"),
        )
        | sales(
            *[(202512, "C3", barcode, 0, 0, 2) for barcode in "AB"],
            *[(202601, "C3", barcode, 0, 0, 1) for barcode in "AB"],
            (202602, "C3", "C", 0, 0, 9),
        ),
        "bu = 'HC'",
    ),
    "sales_force_breakdown": Case(
        [
            ("total", None, None, 15, 2),
            *[("supervisor", "S", None, 3, 1), ("supervisor", None, None, 12, 2)],
            *[("seller", "S", "a", 1, 1), ("seller", "S", None, 2, 1)],
            ("seller", None, "a", 12, 2),
        ],
        sales(
            (202601, "C1", "E1", 1, make_seller_fields("a", "S")),
            (202601, "C1", "E1", 2, make_seller_fields(None, "S")),
            (202601, "C1", "E1", 4, make_seller_fields("a")),
            (202601, "C5", "E1", 8, make_seller_fields("a")),
        ),
        SOLD_HC_FILTER,
        ("level_name", "codigo_supervisor", "codigo_rca", "valor", "buyer_count"),
    ),
    "target_scorecard": Case(
        [
            (1, 1, 140, 100.0, "ATINGIDO", 100),
            (2, 1, 140, 50.0, "NAO_ATINGIDO", 50),
            (3, 1, 140, 25.0, "NAO_ATINGIDO", 30),
            (4, 1, 140, 10.0, "NAO_ATINGIDO", 0),
            (5, 1, 140, None, "SEM_META", 50),
            (6, 1, 0, 0.0, "NAO_ATINGIDO", 0),
        ],
        table(
            "kpi_targets",
            ("FATURAMENTO", "HC", "R$", "140", "70", "42"),
            ("FATURAMENTO", "HC", "R$", "280", "140", "84"),
            ("FATURAMENTO", "HC", "R$", "560", "140.01", "140"),
            ("FATURAMENTO", "HC", "R$", "1400", None, "140.01"),
            ("FATURAMENTO_YTD", "HC", "R$", "1,5", "1"),
            (None, None, None, "1"),
        ),
        columns=(
            "row_id",
            "mes_num",
            "realizado",
            "pct_atingimento",
            "status",
            "faixa_de_ganho",
        ),
        options={"month": 202601, "value_type": "VENDA"},
    ),
    "activation_gap_list": Case(
        [
            ("C3", "FR", "b", 0, 50, 1),
            ("C3", "HC", "b", 50, 50, 2),
            ("C4", "PC", None, -1, Decimal("1.01"), 1),
        ],
        sales(
            (202601, "C3", "E1", 49, make_seller_fields("b")),
            (202512, "C3", "E2", 500, make_seller_fields("a")),
            (202602, "C3", "E1", 1),
            (202602, "C4", "E3", 0.01),
            (202602, "C4", "E4", -1),
        ),
    ),
    "focus_assortment_gaps": Case(
        [("R1", "E1", "HC", 0, 3), ("R1", "E3", "BW", -1, 4), ("R1", "E4", "PC", 0, 3)],
        table(
            "focus_products",
            *[("HC", barcode) for barcode in ("E1", "E2", "E3", " E4", "E9")],
        )
        | sales(
            *[
                (202602, "C1", "E1", 0, 0, units)
                for units in (MAX_BIGINT, MAX_BIGINT, -MAX_BIGINT, -MAX_BIGINT)
            ],
            (202602, "C1", "E2", 0, 0, 3),
            (202602, "C2", "E3", 0, 0, -1),
            (202601, "C2", "E4", 0, 0, 9),
        ),
    ),
    "barcode_families": Case(
        [("9", "10", 3, 1), ("10", "10", 3, 1), ("11", "10", 3, 1), ("5", "5", 1, 0)],
        table("product_catalog", ("011",))
        | table("focus_products", ("HC", "11", "9"), ("HC", "5", " 9"))
        | sales(
            *[
                (202601, "C1", barcode, 1, make_code_field(7))
                for barcode in ("9", "10")
            ],
            *[(202601, "C1", barcode, 1, make_code_field(0)) for barcode in ("9", "5")],
        ),
    ),
    "chain_roots": Case(
        [
            *[
                ("C1", "C2", 2, 3, 225),
                ("C2", "C2", 0, 3, 225),
                ("C3", "C2", 1, 3, 225),
            ],
            *[("C4", "R2", 1, 1, 0), ("C5", "C5", 0, 1, 900)],
        ],
        table(
            "store_registry",
            ("C1", "C3"),
            ("C2", "C3"),
            ("C3", "C2"),
            ("C4", "R2"),
            ("C5", "C5"),
        ),
    ),
    "coverage_movement": Case(
        [
            ("HC", 2025, 12, 1, 1, 0, 0, 0),
            ("HC", 2026, 1, 1, 0, 1, 0, 0),
            ("HC", 2026, 2, 0, 0, 0, 0, 1),
            ("HC", 2026, 3, 1, 0, 0, 1, 0),
        ],
        STEADY_SALES,
        "bu = 'HC'",
    ),
    "activation_streaks": Case(
        [
            ("C1", "HC", 202512, 202601, 2, 200, False),
            ("C1", "HC", 202603, 202603, 1, 100, True),
        ],
        STEADY_SALES,
    ),
    "unit_price_outliers": Case(
        [(1, "7", 2026, 0.99, 3.0, "low"), (10, "7", 2026, 9.01, 3.0, "high")],
        sales(
            *[
                (202601, "C1", "7", price)
                for price in (0.99, 1, 3, 3, 3, 4, 4, 4, 9, 9.01)
            ],
            *[(202501, "C1", "7", price) for price in (0, 1, 1, 1, 1, 1, 1, 1, 1, 50)],
        ),
    ),
    "top_products_per_bu": Case(
        [
            ("HC", 2026, 1, 1, "E1", 30, 2, 0.75, 1),
            ("HC", 2026, 1, 2, "10", 5, 1, 0.125, 0),
            ("HC", 2026, 2, 1, "9", 0, 1, None, 0),
        ],
        table(
            "product_catalog", *[(barcode, "a", "HC") for barcode in ("E1", "9", "10")]
        )
        | sales(
            *[(202601, "C5", "E1", 15)] * 2,
            *[(202601, "C1", barcode, 5) for barcode in ("9", "10")],
            (202602, "C1", "9", 0),
        ),
        options={"count": 2},
    ),
    "chain_abc_classes": Case(
        [
            ("a", 1, 0.8, "A"),
            ("b", 2, 0.9, "B"),
            ("c", 3, 0.95, "B"),
            ("d", 4, 1.0, "C"),
        ],
        table("store_registry", *[(store, None, "1") for store in "abcde"])
        | sales(
            *[(202601, store, "E1", v) for store, v in zip("dcbae", (5, 5, 10, 80, -9))]
        ),
        columns=("chain_id", "rank_no", "cumulative_share", "abc_class"),
    ),
    "invoicing_gap_by_seller": Case(
        [(None, 2026, 1, 4, 2, 1, 40, 20, 27, 0.5)],
        sales(
            *[(202601, "C1", "E1", 10, invoiced) for invoiced in ("x", -1, 4, 17)],
            (202601, "C1", "E1", 0, 99),
        ),
    ),
    "category_growth": Case(
        [
            ("HC", "Sabao", 2025, 1, 10, None, None, None, None),
            ("HC", "Sabao", 2025, 12, -4, 0, None, None, None),
            ("HC", "Sabao", 2026, 1, 25, -4, 10, None, 1.5),
        ],
        sales(
            (202501, "C1", "E1", 10), (202512, "C1", "E1", -4), (202601, "C5", "E1", 25)
        ),
        "faturamento != 0",
    ),
    "store_history": Case(
        [
            *[("C1", JAN, MAR, 1, None), ("C1", APR, None, 2, None)],
            *[("C2", FEB, MAR, 1, "R1"), ("C2", MAR, APR, 2, "R2")],
        ],
        make_store_editions(
            *[
                (JAN, "C1"),
                (JAN, "C1", "later row"),
                (FEB, "C1", *[None] * 6, "new note"),
            ],
            *[(FEB, "C2", "R1"), (MAR, "C2", "R2"), (APR, "C1"), (APR, None)],
        ),
        columns=("cnpj", "valid_from", "valid_to", "version_no", "cnpj_rede"),
    ),
    "revenue_as_registered": Case(
        [("HC", 2025, 12, None, 0, 1, 1, 0), ("HC", 2026, 2, FEB, 12, 10, 2, 4)],
        make_store_editions(
            *[(JAN, "C1", None, "1"), (date(2026, 2, 2), "C1", None, "1")],
            *[(FEB, "C9", None, "1"), (FEB, "C2", None, "1")],
        )
        | sales(
            *[(202512, "C1", "E1", 1), (202602, "C1", "E1", 2)],
            *[(202602, "C9", "E1", 4), (202602, "C2", "E1", 8)],
        ),
    ),
}


@pytest.fixture(scope="module")
def outcome(request, spark, spark_at_scale, tmp_path_factory):
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_case(job, broadcasts):
        case = CASES[job]
        source = write_tables(
            cases_dir / f"{job}-{broadcasts}", make_example_rows() | case.tables
        )
        result_df = JOBS[job](
            spark if broadcasts else spark_at_scale, source, **case.options
        )
        return to_tuples(result_df.filter(case.where).select(*case.columns))

    with ahead_of_time(
        run_case, get_selected_cases(request, "job", "broadcasts")
    ) as get_result:
        yield get_result


@pytest.mark.parametrize(
    ("job", "broadcasts"),
    [*((job, True) for job in CASES), ("focus_assortment_gaps", False)],
)
def test_job_output_matches_expected_rows(outcome, job, broadcasts):
    assert_same_rows(outcome(job, broadcasts), CASES[job].expected)
