from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import rand
from tallyhouse.model.star import DIM_OFFICE, DIM_ORDER_DETAILS
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import materialize, scratch_root, temporary_tables
from tests.support import make_dataframe


def offices(spark, *keys):
    return make_dataframe(
        spark,
        DIM_OFFICE,
        [{"office_key": k, "city": "c", "country": "x"} for k in keys],
    )


def lines(spark, *date_keys):
    return make_dataframe(
        spark, DIM_ORDER_DETAILS, [{"date_key": date_key} for date_key in date_keys]
    )


def get_input_files(df) -> list[Path]:
    return [Path(url.removeprefix("file://")) for url in df.inputFiles()]


def test_folder_remove_rejects_paths_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        Folder(spark, str(tmp_path)).remove("theirs")


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with temporary_tables():
        df = materialize(spark.range(5).withColumn("noise", rand()))
        assert df.count() == 5
        paths = get_input_files(df)
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )
    assert not any(path.exists() for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
