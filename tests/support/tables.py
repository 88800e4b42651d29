"""Helpers for building small input tables. All stores, products, people and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelftally.sources import schemas

SPECS = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}
OPTIONAL_TABLES = {schemas.FIGURES.name}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "binary": pa.binary(),
}


def append_parquet_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table. Columns missing from a row are written as null."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in SPECS[table_name].raw_types.items()
        }
    )
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_index:03d}.parquet"
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write the input tables and return the folder. Required tables default to empty."""
    for name in SPECS:
        if name in rows_by_table or name not in OPTIONAL_TABLES:
            append_parquet_file(folder, name, rows_by_table.get(name, []))
    return str(folder)


def read_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def make_rows_with_ids(table_name: str, rows: list[tuple]) -> list[dict]:
    """Convert tuples in schema order to row dicts, adding a ``row_id`` that starts at 1."""
    return [
        {"row_id": row_id, **dict(zip(SPECS[table_name].cells, row))}
        for row_id, row in enumerate(rows, start=1)
    ]


def make_sales_line(
    line_id, month, cnpj, barcode, sold, invoiced=None, units=1, **overrides
) -> dict:
    """Build a sales or resend row. ``month`` is a YYYYMM integer, such as 202601."""
    return {
        "line_id": line_id,
        "resend_id": line_id,
        "source_file": "export.xlsx",
        "received_at": datetime(2026, 3, 1),
        "ano": str(month // 100),
        "mes_num": str(month % 100),
        "cnpj": cnpj,
        "ean_regular": barcode,
        "vlr_venda": None if sold is None else str(sold),
        "vlr_faturamento": str(sold if invoiced is None else invoiced),
        "quantidade": str(units),
        **overrides,
    }


def make_example_rows() -> dict[str, list[dict]]:
    """Build a dataset small enough to verify by hand: eight sales lines, one per scenario."""
    reference_tables = {
        "product_catalog": [
            ("E1", "Sabao", "HC"),
            ("E2", "Maionese", "FR"),
            ("E3", "Shampoo", "BW"),
            ("E4", "Deo", "PC"),
        ],
        "bu_thresholds": [
            ("HC", "100"),
            ("HC", "500"),
            ("FR", "50.9"),
            ("BW", None),
            ("BW", "70"),
        ],
        "focus_products": [("HC", "E1", None), ("PC", "E7", "E4")],
        "numeric_categories": [("HC", "Sabao"), ("HC", " Maionese ")],
        "kpi_targets": [
            ("FATURAMENTO", "HC", "R$", "1800", "900", "540"),
            ("FATURAMENTO", "FR", "R$"),
        ],
        "store_registry": [
            ("C1", "R1", "1", "1", "0", "PONDERADA", "A"),
            ("C2", "R1", "1", "0", "1", "PONDERADA", "A"),
            ("C3", None, "1", "1", "0", "NUMERICA", "B"),
            ("C4", "R2", "0", "0", "1", "NUMERICA", "B"),
            ("C5", "R3", "1", "0", "0", "ATACADO", "C"),
        ],
    }
    sales = [
        make_sales_line(1, 202512, "C3", "E1", 60, 60, 2),
        make_sales_line(2, 202601, "C3", "E1", 40, 30, 1),
        make_sales_line(3, 202601, "C1", "E1", 70, 70, 3),
        make_sales_line(4, 202601, "C2", "E1", 30, 0, 1),
        make_sales_line(5, 202601, "C1", "E2", None, 55, 5),
        make_sales_line(6, 202601, "C9", "E4", 20, 20, 4),
        make_sales_line(7, 202601, "C1", "E9", 10, 10, 1),
        make_sales_line(8, 202602, "C5", "E1", 900, 900, 90),
    ]
    return {
        "sellout_lines": sales,
        **{
            name: make_rows_with_ids(name, rows)
            for name, rows in reference_tables.items()
        },
    }


class _DirtyCellGenerator:
    """Generates random cell values, mostly valid but occasionally malformed on purpose."""

    NUMBERS = (
        "1,5",
        "R$ 3",
        "inf",
        "1e400",
        "",
        " 7 ",
        "+4",
        "-3.9",
        "1e1",
        "1.015",
        ".5",
        "2.",
    )

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = lambda *options: self.random.choice(options)
        self.stores = [f"{self.random.randrange(2 * 10**13):014d}" for _ in range(40)]
        self.barcodes = [str(2 * 10**12 + 37 * index) for index in range(30)]

    def rarely(self, probability: float = 0.06) -> bool:
        return self.random.random() < probability

    def number(self, value: float) -> str | None:
        return self.pick(None, *self.NUMBERS) if self.rarely(0.04) else str(value)

    def key(self, key: str) -> str | None:
        if not self.rarely(0.1):
            return key
        typos = (key[:5] + "7" + key[6:], key[:8] + key[8:10][::-1] + key[10:])
        format_variants = (
            f" {key}",
            f"{key}\n",
            f"{key}.0",
            f"{key[:2]}.{key[2:8]}/{key[8:]}",
        )
        return self.pick(
            None, "", "000", key.lstrip("0"), f"0{key}", *typos, *format_variants
        )

    def store(self, cnpj: str) -> tuple:
        return (
            self.key(cnpj),
            self.pick(None, cnpj, *map(self.key, self.stores[:12])),
            *[
                self.pick("1", "1", "1", "1", " 1", "1.0", "0", "2", "X", None)
                for _ in range(3)
            ],
            self.pick(*["PONDERADA", "NUMERICA"] * 4, "ATACADO", "Numerica", None),
            self.pick(*"ABCDE", "a", None),
            self.pick(
                "Padaria", "a < b & c", "line\r\nbreak", "bell\x07 _x0041_", None
            ),
        )

    def line(self) -> dict:
        month = self.pick(202412, 202510, 202511, 202512, 202601, 202603)
        received_at = datetime(month // 100, month % 100, 1) + timedelta(
            hours=self.pick(*range(0, 1500, 47))
        )
        product_index = self.random.randrange(len(self.barcodes) - 2)
        units = self.pick(-2, 0, 1, 1, 2, 3, 12)
        sold = round(units * self.pick(9.99, 10, 10, 12.5, 30, 30.01, 3.33), 2)
        if self.rarely(0.002):
            sold = 9_000_000_000_000.01
        return {
            "source_file": self.pick("north.xlsx", "south.xlsx"),
            "received_at": received_at,
            "ano": self.number(month // 100),
            "mes": self.pick("JAN", None),
            "mes_num": self.number(month % 100) if month < 202600 else str(month % 100),
            "cnpj": self.key(
                self.stores[0] if self.rarely(1 / 3) else self.pick(*self.stores[:-3])
            ),
            "codigo": self.number(
                100 + product_index + (product_index % 5 < 3 and self.rarely(0.3))
            ),
            "ean_regular": self.key(self.barcodes[product_index]),
            "vlr_venda": self.number(sold),
            "vlr_faturamento": self.number(
                self.pick(sold, sold, 0, sold / 2, sold + 1)
            ),
            "quantidade": self.number(units),
            "codigo_rca": self.pick("01", "02", "1", None),
            "nome_rca": self.pick("Vendedor Um", "Vendedor\nDois", None),
            "codigo_supervisor": self.pick("S1", "S2", None),
            "nome_supervisor": "Supervisor",
        }


def generate_dirty_rows(seed: int, line_count: int = 2500) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates and malformed values.

    The sales are skewed: one store has about a third of the lines.
    """
    generator = _DirtyCellGenerator(seed)
    pick = generator.pick
    barcodes = generator.barcodes
    stores = generator.stores
    categories = ("Sabão", " Sabão\t", "sabão", "Molho", "Chá", "Creme", None)
    business_units = ("HC", "FR", "BW", "PC")
    hot_store = (stores[0], stores[1], "1", "1", "1", "PONDERADA", "A", "Hiper")
    null_key_stores = [(None, stores[2], "1"), (None, None, "1")]
    registry = [
        hot_store,
        *map(generator.store, stores[4:] + stores[:8]),
        *null_key_stores,
    ]
    products = [
        (
            generator.key(barcode),
            pick(*categories),
            pick(*business_units * 4, "hc", None),
        )
        for barcode in barcodes[3:] + barcodes[5:10]
    ]
    kpis = (
        "FATURAMENTO",
        "FATURAMENTO_YTD",
        "COBERTURA_NUMERICA",
        "SORTIMENTO_PONDERADO",
        None,
    )
    reference_tables = {
        "store_registry": registry,
        "product_catalog": [*products, (None, "Molho", "FR"), (None, None, None)],
        "bu_thresholds": [
            ("HC", "40"),
            ("FR", "25.9"),
            (None, "5"),
            ("BW",),
            ("BW", "9"),
            ("PC ", "1"),
        ],
        "focus_products": [
            *[
                (
                    pick(*business_units),
                    generator.key(pick(*barcodes)),
                    pick(None, generator.key(pick(*barcodes))),
                )
                for _ in range(14)
            ],
            ("HC", None, barcodes[11]),
            ("HC", barcodes[4], barcodes[12]),
            ("HC", "1", barcodes[12]),
        ],
        "numeric_categories": [
            ("HC", "Sabão "),
            ("FR", "Chá"),
            ("FR", "Chá"),
            ("PC", None),
        ],
        "kpi_targets": [
            (
                kpi,
                bu,
                "R$",
                *[generator.number(pick(0, 1, 2, 4, 300.555)) for _ in range(3)],
            )
            for kpi in kpis
            for bu in (*business_units, None)
        ],
    }
    rows_by_table = {
        name: make_rows_with_ids(name, rows) for name, rows in reference_tables.items()
    }

    lines = [generator.line() for _ in range(line_count)]
    lines += generator.random.choices(lines[:20], k=60)
    rows_by_table["sellout_lines"] = [
        {"line_id": 3 * n - 50, **line} for n, line in enumerate(lines)
    ]
    resends = [
        {
            **generator.line(),
            "resend_id": n,
            "received_at": datetime(2026, 4, pick(1, 2, 3)),
        }
        for n in range(line_count // 8)
    ]
    rows_by_table["sellout_resends"] = resends + generator.random.choices(resends, k=80)
    editions = [
        (
            edition_date,
            generator.store(store[0] or stores[3]) if generator.rarely(0.2) else store,
        )
        for edition_date in (
            date(2025, 1, 15),
            date(2025, 11, 1),
            date(2025, 12, 2),
            date(2026, 2, 1),
        )
        for store in registry + [generator.store("99")]
        if not generator.rarely(0.15)
    ]
    edition_rows = make_rows_with_ids(
        "store_editions", [store for _, store in editions]
    )
    rows_by_table["store_editions"] = [
        {**row, "edition_date": edition_date}
        for row, (edition_date, _) in zip(edition_rows, editions)
    ]
    for rows in rows_by_table.values():
        generator.random.shuffle(rows)
    return rows_by_table
