from tests.support import configured
from tierwright.llm.staging import leaving_only_result, materialize


def test_step_cleans_up_only_its_own_staging_tables(spark, tmp_path):
    @leaving_only_result
    def doubled(df):
        return materialize(df, "copy").selectExpr("id * 2 AS id")

    @leaving_only_result
    def quadrupled(df):
        return doubled(doubled(df))

    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            result_df = quadrupled(materialize(spark.range(3), "given"))
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]
    assert sorted(
        table_dir.name.split("-")[0] for table_dir in tmp_path.glob("*/*")
    ) == ["given", "quadrupled"]
