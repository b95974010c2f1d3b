"""Tests for rolling back a published batch."""

import shutil
from urllib.parse import urlparse

import pytest

from curbline import BuildError, Warehouse
from curbline.jobs.bronze import Bronze
from curbline.jobs.publishing import offer, withdraw
from tests.test_publishing import make_month_df, sizes


def test_tables_and_catalog_roll_back_one_batch_at_a_time(spark):
    with Warehouse.scratch_in_catalog(spark) as warehouse:
        bronze = Bronze(warehouse)
        clean_table_name = warehouse.catalog.sql_name(bronze.layer, bronze.clean.name)
        offer(bronze, "2023/01", make_month_df(spark, 3, 1), checks=[])
        offer(bronze, "2023/02", make_month_df(spark, 5, 2), checks=[])
        snapshot_df = bronze.clean.read()
        with pytest.raises(BuildError, match="is not as 2023/01 published it"):
            withdraw(bronze, "2023/01")

        withdraw(bronze, "2023/02")
        with pytest.raises(BuildError):
            withdraw(bronze, "2023/02")
        assert sizes(bronze) == [4, 3, 1]
        assert (spark.table(clean_table_name).count(), snapshot_df.count()) == (3, 5)

        withdraw(bronze, "2023/01")
        assert not any(table.exists() for table in bronze.tables())
        assert not spark.catalog.tableExists(clean_table_name)


def test_rollback_fails_if_retention_deleted_previous_build(spark, warehouse):
    bronze = Bronze(warehouse)
    offer(bronze, "january", make_month_df(spark, 3, 1), checks=[])
    offer(bronze, "february", make_month_df(spark, 5, 2), checks=[])
    (superseded_dir,) = bronze.rejected.superseded()
    shutil.rmtree(urlparse(superseded_dir).path)
    with pytest.raises(BuildError, match="removed since"):
        withdraw(bronze, "february")
    assert sizes(bronze) == [7, 5, 2]
