from unittest.mock import patch

from shelftally.sinks import versioned
from tests.support.compare import assert_same_rows


def test_read_joins_only_replaced_keys_in_each_month(spark, tmp_path):
    schema = "store bigint, ano bigint, mes_num bigint, step int"
    keys = ["store", "ano", "mes_num"]
    table = versioned.KeyedTable(spark, str(tmp_path), schema, keys, by_month=True)
    initial_rows = [
        (store, 2026, month, 0) for store in [None, *range(200)] for month in (1, 2)
    ]
    updated_rows = [(None, 2026, 1, 1), (None, 2026, 2, 1), (0, 2026, 1, 1)]
    table.replace(0, spark.createDataFrame(initial_rows, schema))
    table.replace(1, spark.createDataFrame(updated_rows, schema))
    with patch.object(versioned, "join_on", wraps=versioned.join_on) as join_spy:
        assert_same_rows(table.read(), updated_rows + initial_rows[3:])
    assert join_spy.call_args.args[0].count() == 6
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
