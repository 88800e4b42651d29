"""Input table schemas and their locations in an office's workbooks."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from shelftally.functions.cells import BARCODE, INT, MONEY, TAX_ID, TEXT


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema of an input table.

    Attributes:
        name: the table's file or folder name, without the extension.
        provenance: the columns that identify a row's source, with their Spark types.
        cells: the raw text columns, with the cell type each is parsed as.
    """

    name: str
    provenance: Mapping[str, str]
    cells: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The names of all declared columns."""
        return [*self.provenance, *self.cells]

    @property
    def raw_types(self) -> dict[str, str]:
        """Each column's Spark type before the cells are parsed."""
        return {**self.provenance, **dict.fromkeys(self.cells, "string")}

    @property
    def raw_schema(self) -> str:
        """:attr:`raw_types` as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.raw_types.items()
        )

    @property
    def typed_cell_schema(self) -> str:
        """The schema of the parsed cell columns, as a DDL string."""
        spark_types = {INT: "bigint", MONEY: "double"}
        return ", ".join(
            f"{name} {spark_types.get(cell_type, 'string')}"
            for name, cell_type in self.cells.items()
        )

    def with_text_cells(self, names: Iterable[str]) -> "TableSpec":
        """Return this spec with any undeclared ``names`` added as required text columns."""
        extra_cells = {name: TEXT for name in names if name not in self.columns}
        return (
            replace(self, cells={**self.cells, **extra_cells}) if extra_cells else self
        )


_DELIVERY_COLUMNS = {"source_file": "string", "received_at": "timestamp_ntz"}
_ROW_ID = {"row_id": "bigint"}
_SALES_CELLS = {
    "ano": INT,
    "mes": TEXT,
    "mes_num": INT,
    "cnpj": TAX_ID,
    "codigo": INT,
    "ean_regular": BARCODE,
    "vlr_venda": MONEY,
    "vlr_faturamento": MONEY,
    "quantidade": INT,
    "codigo_rca": TEXT,
    "nome_rca": TEXT,
    "codigo_supervisor": TEXT,
    "nome_supervisor": TEXT,
}
_STORE_CELLS = {
    "cnpj": TAX_ID,
    "cnpj_rede": TAX_ID,
    "hc": INT,
    "fr": INT,
    "bpc": INT,
    "tipo": TEXT,
    "classificacao_pdv": TEXT,
    "grupo": TEXT,
}

SALES = TableSpec(
    "sellout_lines", {"line_id": "bigint", **_DELIVERY_COLUMNS}, _SALES_CELLS
)
RESENDS = TableSpec(
    "sellout_resends", {"resend_id": "bigint", **_DELIVERY_COLUMNS}, _SALES_CELLS
)
REGISTRY = TableSpec("store_registry", _ROW_ID, _STORE_CELLS)
EDITIONS = TableSpec(
    "store_editions", {**_ROW_ID, "edition_date": "date"}, _STORE_CELLS
)
CATALOG = TableSpec(
    "product_catalog", _ROW_ID, {"ean_regular": BARCODE, "ppa": TEXT, "bu": TEXT}
)
THRESHOLDS = TableSpec("bu_thresholds", _ROW_ID, {"bu": TEXT, "valor_minimo": INT})
FOCUS = TableSpec(
    "focus_products",
    _ROW_ID,
    {"bu": TEXT, "ean_regular": BARCODE, "outros_eans_validos": BARCODE},
)
CATEGORIES = TableSpec("numeric_categories", _ROW_ID, {"bu": TEXT, "ppa": TEXT})
TARGETS = TableSpec(
    "kpi_targets",
    _ROW_ID,
    {
        "kpi": TEXT,
        "bu": TEXT,
        "unidade_de_medida": TEXT,
        "ganho_100": MONEY,
        "ganho_50": MONEY,
        "ganho_30": MONEY,
    },
)
FIGURES = TableSpec(
    "manufacturer_figures",
    _ROW_ID,
    {"kpi": TEXT, "bu": TEXT, "ano": INT, "mes_num": INT, "realizado": MONEY},
)
WORKBOOK_FILES = TableSpec(
    "workbook_files",
    {
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    {},
)


@dataclass(frozen=True)
class WorkbookInput:
    """The location and layout of one input in an office's folder.

    Attributes:
        name: the input's name in reports.
        table: the target table whose cell columns it populates.
        prefix: the file name prefix of its workbooks.
        sheet: the sheet to read, or None to read all sheets.
        header_row: zero-based index of the header row; rows above it are a banner.
        headers: the header of each cell column of ``table``, in order.
        all_files: union all matching workbooks instead of using only the one whose name sorts last.
    """

    name: str
    table: TableSpec
    prefix: str
    sheet: str | None
    header_row: int
    headers: tuple[str, ...]
    all_files: bool = False


Layout = tuple[WorkbookInput, ...]

# File prefixes, sheet names, header positions and headers as they appear in the offices' workbooks.
STANDARD_LAYOUT: Layout = (
    WorkbookInput(
        name="stores",
        table=REGISTRY,
        prefix="Base_",
        sheet="BaseDeLojas",
        header_row=10,
        headers=(
            "CNPJ",
            "CNPJ_Rede",
            "HC",
            "FR",
            "BPC",
            "Tipo",
            "Classificação PDV",
            "Grupo",
        ),
    ),
    WorkbookInput(
        name="catalog",
        table=CATALOG,
        prefix="Programa_",
        sheet="EANS_PPA",
        header_row=7,
        headers=("EAN Regular", "PPA", "BU"),
        all_files=True,
    ),
    WorkbookInput(
        name="thresholds",
        table=THRESHOLDS,
        prefix="Programa_",
        sheet="Resumo_Ponderada",
        header_row=7,
        headers=("BU", "Valo Mínimo para considerar Positivada"),
    ),
    WorkbookInput(
        name="focus_items",
        table=FOCUS,
        prefix="Programa_",
        sheet="Sort. - Pond",
        header_row=7,
        headers=("BU", "EAN Regular", "Outros EANS válidos"),
    ),
    WorkbookInput(
        name="numeric_categories",
        table=CATEGORIES,
        prefix="Programa_",
        sheet="Sort. - Num",
        header_row=7,
        headers=("BU", "PPA"),
    ),
    WorkbookInput(
        name="targets",
        table=TARGETS,
        prefix="Programa_",
        sheet="Metas e realizado",
        header_row=8,
        headers=(
            "KPI",
            "BU",
            "Unidade de Medida",
            "100% do Ganho",
            "50% do Ganho",
            "30% do Ganho",
        ),
    ),
    WorkbookInput(
        name="sales",
        table=SALES,
        prefix="Padrão_de_Vendas",
        sheet=None,
        header_row=0,
        headers=tuple(name.upper() for name in _SALES_CELLS),
    ),
)
