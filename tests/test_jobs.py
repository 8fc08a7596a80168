import json

import pytest
from pyspark.errors import AnalysisException

from airstrata.__main__ import main
from airstrata.operators.sql import apply_sql
from airstrata.plans import layers
from airstrata.queries.sandbox import land_devices
from airstrata.sensors.schemas import AVERAGE_REPORT_SCHEMA
from airstrata.sources.tables import Table
from tests.helpers import (
    collect_multiset,
    day,
    make_devices_df,
    make_df,
    write_landing_rows,
    landed,
    collect_tuples,
)

ROW_SCHEMA = "id int, value int, day date"


@pytest.fixture
def raw(spark, tmp_path):
    """Write day-partitioned input for the `dev` environment and return a raw job spec that upserts it."""
    source_df = make_df(
        spark, [(1, 10, day(1)), (2, 20, day(2)), (1, 30, day(3))], ROW_SCHEMA
    )
    source_df.write.partitionBy("day").orc(str(tmp_path / "dev/in"))
    return {
        "env": "dev",
        "extract": {
            "format": "orc",
            "load": f"{tmp_path}/{{ENV}}/in/",
            "source_partition": "day",
        },
        "load": {
            "format": "table",
            "load_path": f"{tmp_path}/{{ENV}}/out/",
            "mode": "merge",
            "merge_conditions": {"id": "id"},
        },
    }


def stored(spark, tmp_path):
    return collect_multiset(
        Table(spark, str(tmp_path / "dev/out")).read(), "id", "value"
    )


def test_sql_transform_reads_source_and_lookup_tables_for_configured_env(
    spark, raw, tmp_path
):
    make_df(spark, [(1, 100)], "id int, bonus int").write.parquet(
        str(tmp_path / "dev/bonuses")
    )
    (tmp_path / "newest.sql").write_text(
        """WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day DESC) AS age FROM TEMP)
        SELECT id, value + coalesce(bonus, 0) AS value FROM numbered LEFT JOIN bonuses USING (id) WHERE age = 1"""
    )
    raw["transform"] = {
        "sql": "newest.sql",
        "tables": {"bonuses": {"format": "table", "load": "{HOME}/{ENV}/bonuses"}},
    }
    (tmp_path / "job.json").write_text(json.dumps(raw))
    main(["--conf-file", str(tmp_path / "job.json"), "--set", f"HOME={tmp_path}"])
    assert stored(spark, tmp_path) == {(1, 130): 1, (2, 20): 1}
    assert not spark.catalog.tableExists("TEMP") and not spark.catalog.tableExists(
        "bonuses"
    )


def test_apply_sql_does_not_replace_existing_temp_view(spark):
    session = spark.newSession()
    session.range(3).createTempView("mine")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        apply_sql(session.range(1), "SELECT * FROM mine", {"mine": session.range(2)})
    assert session.table("mine").count() == 3 and not session.catalog.tableExists(
        "TEMP"
    )


def test_catch_up_and_repair_run_from_cli_and_reject_dates(spark, lake, capsys):
    write_landing_rows(lake, [landed()])
    land_devices(lake, make_devices_df(spark, [("a", "infrared", "office", "Oak")]))
    lake_args = ["--root", lake.root, "--env", lake.env]
    for job_flag in ("--catch-up", "--repair-gold"):
        main([job_flag, *lake_args])
        with pytest.raises(SystemExit):
            main([job_flag, *lake_args, "--dates", "2024-03-01"])
    assert capsys.readouterr().out == "2024-03-01\n0 readings repaired\n"
