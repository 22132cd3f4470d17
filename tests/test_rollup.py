"""Tests that census counts roll up the area hierarchy with a bounded number of rows per task."""

from collections import defaultdict

from rowgraft.analytics.areas import aggregate_census_counts
from rowgraft.operators import sizes
from tests.comparing import to_multiset, session_settings
from tests.recording import recording


def test_aggregated_rows_per_task_stay_bounded_as_census_grows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 2000, raising=False)
    files = [f"{i}.csv" for i in range(10)]
    headers = [(name, 1, "All people") for name in files]
    measures = table("file_name string, cell_no int, label string", *headers)

    def get_max_rows_per_task(num_areas: int) -> int:
        code_exprs = "string(id) AS oa", "string(id DIV 3) AS lsoa", "'only' AS lad"
        areas = spark.range(num_areas, numPartitions=1).selectExpr("id", *code_exprs)
        cells_expr = "array(double(nullif(id % 7, 0))) AS cells"
        census_df = areas.selectExpr(
            "oa", f"explode(array{tuple(files)}) AS file_name", cells_expr
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            with recording(spark) as metrics:
                actual = to_multiset(
                    aggregate_census_counts(
                        census_df, measures, areas.drop("id"), ["lsoa", "lad"]
                    )
                )

        values_by_area = defaultdict(list)
        for i in range(num_areas):
            for area in (("lsoa", str(i // 3)), ("lad", "only")):
                values_by_area[area] += [i % 7] if i % 7 else []
        assert actual == to_multiset(
            [
                (*area, name, 1, sum(values), len(values))
                for area, values in values_by_area.items()
                for name in files
            ]
        )
        return max(metrics.rows_by_task("HashAggregate.*file_name"))

    assert get_max_rows_per_task(4800) < 2.5 * get_max_rows_per_task(600)
