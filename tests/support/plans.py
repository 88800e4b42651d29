"""Inspect query plans for shuffles, which results on small test data would not reveal."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from shelftally.session import TASK_ROWS_SETTING


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def find_shuffles_with_column(column: str, df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle whose input includes ``column``."""
    return re.findall(
        rf"\) Exchange\nInput.*\b{column}#.*\nArguments: (.*)", get_plan_text(df)
    )


def tasks_of(partitioning: str) -> int:
    return int(re.findall(r", (\d+)\)", partitioning)[-1])


def create_small_task_session(spark: SparkSession, rows_per_task: int) -> SparkSession:
    """Create a session with automatic broadcast joins disabled and the given ``rows_per_task``."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_ROWS_SETTING, rows_per_task)
    return session


def count_sales_lines(spark: SparkSession, data_dir: str) -> int:
    return spark.read.parquet(f"{data_dir}/sellout_lines.parquet").count()
