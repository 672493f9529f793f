"""A refresh with missing inputs reports the cause and leaves the stored tables readable."""

import pytest

from bazaar.plans.graph import ShopModels
from bazaar.plans.models import ModelsFailed
from bazaar.plans.refresh_jobs import daily_batch_refresh
from bazaar.sources.tables import current_table, materialize_table


class _WithoutTable(ShopModels):
    missing = ""

    def table(self, name):
        if name == self.missing:
            raise FileNotFoundError(f"{name} did not arrive")
        return super().table(name)


@pytest.mark.parametrize("missing, model, tests", [("raw_clickstream", "stg_clickstream", 20), ("depots", "stg_distribution_centers", 17)])
def test_failed_models_are_reported(spark, sf_small, scratch, missing, model, tests):
    mart = materialize_table(spark.range(3), f"{scratch}/models/fct_clickstream_sessions")
    base = _WithoutTable(spark, sf_small)
    base.missing = missing
    with pytest.raises(ModelsFailed, match=f"{model}: {missing} did not arrive"):
        daily_batch_refresh(spark, base, scratch)
    assert current_table(spark, f"{scratch}/test_report").count() == tests
    assert mart.count() == 3 and current_table(spark, f"{scratch}/models/fct_daily_sales").count() > 0


def test_failed_write_keeps_the_table(spark, scratch):
    materialize_table(spark.range(5), f"{scratch}/t")
    with pytest.raises(Exception, match="made to fail"):
        materialize_table(spark.range(9).selectExpr("if(id < 8, id, raise_error('made to fail')) as id"), f"{scratch}/t")
    assert current_table(spark, f"{scratch}/t").count() == 5


def test_views_show_public_columns_only(spark, sf_small):
    from bazaar.operators.staging import CLICKSTREAM_COLUMNS
    from bazaar.plans.models import rebuild_all_models

    m = ShopModels(spark, sf_small)
    rebuild_all_models(spark, m.table, f"{m_dir(spark)}/views", view_prefix="public_")
    assert spark.table("public_stg_clickstream").columns == CLICKSTREAM_COLUMNS


def m_dir(spark):
    from bazaar.session import work_path

    return work_path(spark, "view-test")


def test_files_without_loadable_lines_do_not_stop_the_refresh(spark, sf_small, scratch):
    from bazaar.schemas import LANDING_CSV

    base = ShopModels(spark, sf_small)
    lines = [("raw/users/header.csv", 1, "id,first_name"), ("raw/orders/bad.csv", 1, "order_id"), ("raw/orders/bad.csv", 2, "x,y")]
    drop = ShopModels(spark, sf_small, {"landing_csv": spark.createDataFrame(lines, LANDING_CSV)})
    assert daily_batch_refresh(spark, drop, scratch).count() == 20
    assert daily_batch_refresh(spark, base, scratch).count() == 20
