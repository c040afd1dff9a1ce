"""Shapes of the physical plans that the scale design relies on."""

import pytest
from conftest import tables_dir

from roadwatch import jobs
from roadwatch.plans.traffic import count_sightings, poi_traffic
from roadwatch.sources.tables import read_readings
from roadwatch.streaming.sinks import batch_writer, read_batches
from roadwatch.streaming.workdir import new_run_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_geofence_is_one_stage_that_parses_once(spark):
    plan = _plan(poi_traffic(read_readings(spark, tables_dir("sf0.001"))))
    assert "Exchange" not in plan
    assert "Generate inline" in plan
    assert plan.count("translate(latitude") == 1
    assert plan.count("translate(longitude") == 1


def test_fence_table_is_matched_by_a_hash_join_on_cells(spark):
    plan = _plan(jobs.poi_traffic_multi(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "_cell_lat" in plan


def test_sightings_shuffle_twice_and_only_slots_reach_a_window(spark):
    plan = _plan(count_sightings(read_readings(spark, tables_dir("sf0.001"))))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_min_by" in plan
    window = [line for line in plan.splitlines() if "Window [lag" in line]
    assert window and "_slot" in window[0] and plan.index("Window [lag") < plan.index("min_by")
    assert "ReadSchema: struct<seq:bigint,vehicle_id:string,vehicle_type:string,route_id:string,ts_ms:bigint>" in plan


def test_messages_are_decoded_by_one_python_evaluation(spark):
    plan = _plan(jobs.decode_readings(spark, tables_dir("sf0.001")))
    assert plan.count("ArrowEvalPython") == 1


def test_store_compaction_combines_map_side(spark):
    plan = _plan(jobs.total_writes_current(spark, tables_dir("sf0.001")))
    assert "partial_max_by" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_only_bad_messages_are_shuffled_and_counts_skip_the_position_dedup(spark):
    plan = _plan(jobs.message_quarantine(spark, tables_dir("sf0.001")))
    assert plan.index("Exchange") < plan.index("Filter") < plan.index("ArrowEvalPython"), "the filter runs before the shuffle"
    assert _plan(jobs.total_traffic_from_messages(spark, tables_dir("sf0.001"))).count("any_value") == 0


def test_a_drifted_table_raises(spark):
    readings = read_readings(spark, tables_dir("sf0.001"))
    for drifted in (readings.withColumnRenamed("vehicle_id", "vehicle"), readings.withColumn("seq", readings["seq"].cast("string"))):
        folder = new_run_dir(spark, "drifted")
        drifted.limit(5).write.parquet(f"{folder}/sensor_readings.parquet")
        with pytest.raises(ValueError, match="vehicle_id|seq"):
            read_readings(spark, folder)


def test_rows_of_one_batch_are_not_brought_to_one_task(spark, tmp_path):
    path, limit = str(tmp_path / "table"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows = spark.range(10)
    batch_writer(path)(rows, 0)
    # As for a table above the limit.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = read_batches(spark, path, rows.schema)
        assert "SortMergeJoin" not in _plan(found) and "ShuffledHashJoin" not in _plan(found)
        assert found.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
