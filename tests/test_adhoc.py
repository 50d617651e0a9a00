"""Test the ad hoc reports on small tables containing nulls, ties, duplicates and boundary values."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest

from tarn.plans import adhoc
from tests.builders import at, write_table
from tests.comparison import assert_job_matches_its_sql

# The malformed JSON strings are synthetic test data.
PROPS_SAMPLES = [
    *(
        None,
        '{"k": 7}',
        ' { "k" : -2 } ',
        '{"k": "7"}',
        '{"k": 7.0}',
        '{"k": 9223372036854775808}',
        '{"K": 7}',
    ),
    *('{"a": {"k": 7}}', '[{"k": 7}]', '{"k": 7', '{"k": 7, "cut": fal', '{"k": 7} x'),
    *('{"k": 7},"x":2', '{"k": 7},"whole":true} junk', '{"k": 7}] junk'),
]
DATES = [
    None,
    datetime(1996, 1, 1),
    datetime(1996, 12, 31, 23, 59),
    datetime(1997, 6, 1),
    datetime(1998, 1, 1),
]

COLUMN_VALUE_CHOICES = {
    "events": {
        "event_id bigint": range(4),
        "ts timestamp_ntz": [None, *map(at, (0, 0.001, 59, 150, 2000))],
        "user_id bigint": [None, 0, 0, 0, 1, 2],
        "event_type string": [None, "purchase", "Purchase", "view"],
        "value double": [None, None, 1.5, -2.0],
        "props string": PROPS_SAMPLES,
    },
    "orders": {
        "o_orderkey bigint": None,
        "o_custkey bigint": [None] * 5 + list(range(60)),
        "o_totalprice double": [None, 0.5, -2.5, 10.0, 10.0, 10.0000001],
        "o_orderdate timestamp_ntz": DATES,
        "o_orderpriority string": [None, "", "NO HYPHEN", "1- A-B ", "2-\tGröße😀"],
    },
    "lineitem": {
        "l_orderkey bigint": range(500),
        "l_quantity double": [None, 30.0, 29.5],
        "l_returnflag string": [None, "R", "r"],
        "l_linestatus string": [None, "O"],
    },
    "part": {
        "p_retailprice double": [None, -0.01, 0.0, 949.99, 1000.0, 100000.0, math.nan]
    },
    "embeddings": {
        "vec_id bigint": None,
        "embedding array<float>": [None, [], [None], [0.0, None, -1.5, 2.25]],
    },
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write test tables, sampling each column from its choices or using the row index if it has none."""
    path = tmp_path_factory.mktemp("odd")
    rng = random.Random(6)
    for name, columns in COLUMN_VALUE_CHOICES.items():
        records = [
            {
                column.split()[0]: rng.choice(choices) if choices else row_index
                for column, choices in columns.items()
            }
            for row_index in range(300)
        ]
        write_table(path, name, records, ", ".join(columns))
    return path


@pytest.mark.parametrize(
    "job",
    [
        adhoc.array_measures,
        adhoc.customer_sets,
        adhoc.daily_users,
        adhoc.hourly_json_figures,
        adhoc.largest_orders,
        adhoc.order_expressions,
        adhoc.orders_above_customer_mean,
        adhoc.orders_by_return,
        adhoc.parts_by_price_band,
        adhoc.quantity_cube,
        adhoc.run_sql,
    ],
)
def test_report_matches_reference_sql_on_edge_cases(spark, folder, job):
    assert assert_job_matches_its_sql(job, spark, folder) > 0


def test_cube_returns_grand_total_row_for_empty_table(spark, tmp_path):
    write_table(
        tmp_path,
        "lineitem",
        [],
        "l_returnflag string, l_linestatus string, l_quantity double",
    )
    assert adhoc.quantity_cube(spark, str(tmp_path)).collect() == [
        (None, None, True, True, 0, None)
    ]
