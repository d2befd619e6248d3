from tests.support.results import assert_same_as_sql, final_plan
from tillhouse.plans.quality import queries
from tillhouse.plans.statements import statement


def test_referential_integrity_check_sizes_partitions_by_id_count(
    spark, dirty_dir, monkeypatch
):
    monkeypatch.setattr(queries, "IDS_PER_TASK", 200)
    result_df = queries.source_relation_check(spark, dirty_dir)
    assert "REPARTITION_BY_NUM" in final_plan(result_df)
    assert_same_as_sql(result_df, dirty_dir, statement("source_relation_check"))
