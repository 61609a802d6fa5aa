"""Interrupted writes are never read and never stand in the way."""

import shutil


from formcast.operators.current import current_rows
from formcast.plans import common


def test_half_written_current_rows_are_not_read(spark, small_dir, tmp_path):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    shutil.copy(f"{small_dir}/match_log.parquet", data_dir)
    broken = common.new_attempt(common.current_path(spark, str(data_dir)))
    common.log(spark, str(data_dir)).limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    wanted = current_rows(common.log(spark, str(data_dir))).count()
    assert common.current(spark, str(data_dir)).count() == wanted
    assert common.current(spark, str(data_dir)).count() == wanted
    assert len(common.folders(spark, common.current_path(spark, str(data_dir)))) == 2
