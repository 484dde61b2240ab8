"""Plan shapes that matter at scale: JVM-only cleaning, pruned scans, one exchange."""

from __future__ import annotations

from atrium.operators import cleaning, headers
from atrium.session import spread
from atrium.sources.tables import read_table
from compare import data_dir


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python_and_with_one_exchange(spark):
    raw = spread(read_table(spark, data_dir("sf0.01"), "raw_rows"), headers.TABLE_KEY)
    plan = executed(cleaning.clean_table(raw))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange ") == 1


def test_counts_per_table_are_summed_in_part_before_tables_meet(spark):
    raw = read_table(spark, data_dir("sf0.01"), "raw_rows")
    for count in (cleaning.cleaning_funnel, cleaning.header_variant_census):
        dealt = [line for line in executed(count(raw)).splitlines() if "Exchange hashpartitioning(page_id" in line]
        assert dealt and any("row_idx" in line for line in dealt) and not any("REPARTITION" in line for line in dealt)


def test_scans_read_only_needed_columns(spark):
    from atrium.operators import regression

    folder = data_dir("sf0.01")
    feats = regression.model_features(read_table(spark, folder, "museum_fact"), read_table(spark, folder, "city_dim"))
    plan = executed(feats)
    assert "ReadSchema: struct<id:bigint,visitors_count:bigint,city_id:bigint>" in plan
    assert "ReadSchema: struct<id:bigint,population:bigint>" in plan
    assert "IsNotNull(population)" in plan


def test_spread_leaves_split_inputs_alone(spark):
    many = spark.range(1000).repartition(16)
    assert spread(many, ["id"]) is many
    few = spark.range(1000).coalesce(1)
    spread_few = spread(few, ["id"])
    assert spread_few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r["id"] for r in spread_few.collect()) == list(range(1000))


def test_scale_conf_sizes_partitions():
    from atrium.session import scale_conf

    conf = scale_conf(100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"
