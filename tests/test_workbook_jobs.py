"""Compare workbook jobs with a pure-Python reference on sample and hand-written invalid inputs."""

from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache

import pytest

from shelftally.functions.headers import normalized_name
from shelftally.jobs import JOBS
from tests.support import plain_workbooks as plain
from tests.support.background import ahead_of_time, get_selected_cases
from tests.support.compare import run_reference_sql, to_tuples
from tests.support.offices import INPUTS
from tests.support.tables import read_rows, write_tables


def exact_sum(amounts) -> Decimal:
    return sum(Decimal(str(amount)) for amount in amounts if amount is not None)


class ExpectedResults:
    """Expected job outputs for a ``workbook_files`` table, in methods named after the jobs."""

    def __init__(self, source, tmp_path_factory):
        self.files = read_rows(source, "workbook_files")
        self.folders = plain.folders(self.files)
        self.sound = {
            name: inputs
            for name, inputs in sorted(self.folders.items())
            if plain.all_inputs_valid(inputs)
        }
        self.new_folder = lambda: tmp_path_factory.mktemp("office")
        self.detail = cache(
            lambda name: self.defined("reconciliation_detail", self.sound[name])
        )

    def defined(self, query_name, *offices):
        return run_reference_sql(
            query_name, write_tables(self.new_folder(), plain.to_sheet_tables(*offices))
        )

    def inputs(self, input_name=None, status=None):
        for folder, inputs in self.folders.items():
            for dataset in inputs.values():
                if input_name in (None, dataset.item.name) and status in (
                    None,
                    dataset.status,
                ):
                    yield folder, dataset

    def select_input_files(self):
        sizes = {
            (file["folder"], file["file_name"]): len(file["content"])
            for file in self.files
        }
        for folder, dataset in self.inputs():
            for name in dataset.matches:
                yield folder, dataset.item.name, name, name in dataset.selected, sizes[
                    folder, name
                ]

    def decode_workbook_cells(self):
        for file in self.files:
            workbook = file["file_name"].endswith(".xlsx") and plain.read(
                file["content"]
            )
            for index, (name, cells) in enumerate((workbook or {}).items()):
                for position, text in cells.items():
                    yield file["folder"], file[
                        "file_name"
                    ], index, name, *position, text

    def normalize_headers(self):
        for folder, dataset in self.inputs():
            for file_name, _, sheet, headers, _ in dataset.sheets():
                header_counts = Counter(map(normalized_name, headers.values()))
                for column, raw_name in headers.items():
                    name = normalized_name(raw_name)
                    flags = name in dataset.declared, header_counts[name] > 1
                    yield folder, file_name, sheet, column, dataset.item.name, raw_name, name, *flags

    def validate_workbook_folders(self):
        for folder, dataset in self.inputs():
            yield folder, dataset.item.name, dataset.status, folder in self.sound

    def stack_sales_sheets(self):
        for folder, dataset in self.inputs("sales", "ok"):
            for position, values in dataset.typed_rows():
                yield folder, *position, *values

    def stack_store_sheets(self):
        for folder, dataset in self.inputs("stores", "ok"):
            for (file_name, _, row), values in dataset.typed_rows():
                yield folder, file_name, row, *values

    def stack_catalog_files(self):
        for folder, dataset in self.inputs("catalog", "ok"):
            for order, ((file_name, _, row), values) in enumerate(
                dataset.typed_rows(), start=1
            ):
                yield folder, file_name, row, order, *values

    def stage_workbook_inputs(self):
        for folder, dataset in self.inputs(status="ok"):
            rows = [values for _, values in dataset.raw_rows()]
            null_count = sum(row.count(None) for row in rows)
            staged = (
                {row[0] for row in rows} - {None}
                if dataset.item.name == "thresholds"
                else rows
            )
            yield folder, dataset.item.name, len(dataset.selected), len(
                rows
            ), null_count, len(staged)

    def reconcile_workbook_folders(self):
        return [
            (folder, *row)
            for folder in self.sound
            for row in to_tuples(self.detail(folder))
        ]

    def office_scorecards(self):
        for folder, inputs in self.sound.items():
            sheet_rows = [row for (*_, row), _ in inputs["targets"].raw_rows()]
            for row_id, *scores in to_tuples(self.defined("target_scorecard", inputs)):
                yield folder, sheet_rows[row_id], *scores

    def publish_office_kpi_tables(self):
        columns = "cnpj chain_id tipo classificacao_pdv class_order kpi bu ano mes_num tipo_vlr valor"
        columns = [*columns.split(), "meta_positivada", "positivado", "realizado"]
        class_keys = ["class_order", "classificacao_pdv", "kpi"]
        for folder, inputs in self.sound.items():
            for name, job, leading_keys in (
                ("base_df_geral", "consolidate_store_bu", ["cnpj"]),
                ("dataframe_kip_final", "kpis_by_store_class", class_keys),
                ("principal_kpi", "kpis_by_bu", ["kpi"]),
            ):
                sort_keys = [*leading_keys, "bu", "ano", "mes_num", "tipo_vlr"]
                table = self.defined(job, inputs).sort_by(
                    [(key, "ascending") for key in sort_keys]
                )
                for row_no, row in enumerate(table.to_pylist(), start=1):
                    yield folder, name, row_no, *map(row.get, columns)

    def diff_workbook_editions(self):
        contents = {
            (file["folder"], file["file_name"]): file["content"] for file in self.files
        }
        key_indices = {
            "targets": (0, 1),
            "sales": (0, 2),
            "focus_items": (1,),
            "numeric_categories": (1,),
        }
        for folder, dataset in self.inputs():
            file_names, spec = sorted(dataset.matches)[-2:], dataset.item
            editions = [
                plain.Input(spec, {name: contents[folder, name]}) for name in file_names
            ]
            if spec.all_files or [edition.status for edition in editions] != [
                "ok",
                "ok",
            ]:
                continue
            groups = defaultdict(lambda: (Counter(), Counter()))
            for edition_index, edition in enumerate(editions):
                for _, values in edition.typed_rows():
                    key = [values[index] for index in key_indices.get(spec.name, (0,))]
                    key = [
                        None if part is None else str(part) for part in [*key, None][:2]
                    ]
                    groups[tuple(key)][edition_index][tuple(values)] += 1
            for key, (old, new) in groups.items():
                if old != new:
                    change_type = (
                        "changed" if old and new else "added" if new else "removed"
                    )
                    counts = (
                        (old & new).total(),
                        (old - new).total(),
                        (new - old).total(),
                    )
                    yield folder, spec.name, *key, file_names[0], change_type, *counts

    def update_changed_folders(self):
        for folder, inputs in self.folders.items():
            if folder in self.sound:
                detail = self.detail(folder)
                targets = list(inputs["targets"].raw_rows())
                invoiced_total = exact_sum(detail["faturamento"].to_pylist())
                yield folder, "redone", "published", detail.num_rows, len(
                    targets
                ), invoiced_total
            else:
                yield folder, "redone", "rejected", 0, 0, 0

    def rerun_changed_folders(self):
        month_start = (
            max(file["modified_at"] for file in self.files).date().replace(day=1)
        )
        previous_folders = plain.folders(
            [f for f in self.files if f["modified_at"].date() < month_start]
        )
        for folder, _, *totals in self.update_changed_folders():
            selections = [
                [dataset.selected for dataset in snapshot.get(folder, {}).values()]
                for snapshot in (previous_folders, self.folders)
            ]
            yield folder, (
                "kept" if selections[0] == selections[1] else "redone"
            ), *totals

    def stream_workbook_sales(self):
        for file in self.files:
            dataset = plain.Input(INPUTS["sales"], {file["file_name"]: file["content"]})
            if dataset.matches:
                rows = [
                    values
                    for _, values in dataset.typed_rows()
                    if dataset.status == "ok"
                ]
                totals = [exact_sum(row[column] for row in rows) for column in (6, 7)]
                yield file["folder"], file["file_name"], dataset.status, len(
                    rows
                ), *totals

    def kpis_from_workbooks(self):
        return self.defined("kpis_by_bu", *self.sound.values())


CHECKED_JOBS = [name for name in JOBS if hasattr(ExpectedResults, name)]


@pytest.fixture(scope="module")
def sources(sample, messy, empty):
    return {"sample": sample, "faulty": messy, "empty": empty}


@pytest.fixture(scope="module")
def expected(sources, tmp_path_factory):
    return cache(lambda offices: ExpectedResults(sources[offices], tmp_path_factory))


@pytest.fixture(scope="module")
def actual(request, spark, spark_at_scale, sources):
    def run_job(job, offices):
        return to_tuples(
            JOBS[job](
                spark_at_scale if offices == "faulty" else spark, sources[offices]
            )
        )

    with ahead_of_time(
        run_job, get_selected_cases(request, "job", "offices")
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("job", [*CHECKED_JOBS, "export_folder_workbooks"])
@pytest.mark.parametrize("offices", ["empty"])
def test_empty_input_returns_no_rows(actual, job, offices):
    assert actual(job, offices) == []


def test_faulty_offices_cover_every_validation_status(expected):
    failures = {
        (folder, dataset.item.name): dataset.status
        for folder, dataset in expected("faulty").inputs()
        if dataset.status != "ok" and folder != "notes"
    }
    assert failures == {
        ("cut off", "sales"): "unreadable",
        ("bad last sheet", "sales"): "unreadable",
        ("no sheet", "targets"): "no_sheet",
        ("no sheet", "sales"): "no_header",
        ("header twice", "stores"): "header_twice",
        ("no header", "stores"): "no_header",
    }
    assert {
        dataset.status for dataset in expected("faulty").folders["notes"].values()
    } == {"no_file"}
