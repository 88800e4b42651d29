"""The file count of a table partitioned by office scales with offices, not offices x tasks."""

from shelftally import jobs
from tests.support import offices, tables


def test_sales_outside_catalog_avoids_small_files(spark_at_scale, tmp_path_factory):
    # Synthetic offices that sell only barcodes missing from their catalogs.
    sales = [[2026, "JAN", 1, 101, 7, barcode] for barcode in range(500, 540)]
    files = offices.build_valid_office_files()
    files[offices.SALES_FILE] = offices.build_workbook(offices.sheet("sales", sales))
    rows = [
        {
            "folder": folder,
            "file_name": name,
            "modified_at": offices.MARCH,
            "content": content,
        }
        for folder in "abcdef"
        for name, content in files.items()
    ]
    source = tables.write_tables(
        tmp_path_factory.mktemp("offices"), {"workbook_files": rows}
    )
    output_dir = tmp_path_factory.mktemp("published")
    jobs.publish_office_kpi_tables(spark_at_scale, source, str(output_dir))

    table_path = output_dir / "sales_outside_catalog"
    assert spark_at_scale.read.parquet(str(table_path)).count() == 6 * len(sales)
    num_tasks = spark_at_scale.sparkContext.defaultParallelism
    assert 6 <= len(list(table_path.glob("folder=*/*.parquet"))) < 6 + num_tasks
