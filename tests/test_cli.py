import os
import tempfile

import pytest

from platewise.__main__ import find_job, main
from platewise.plans import catalog_reports


def test_find_job():
    assert find_job("cuisine_stats") is catalog_reports.cuisine_stats
    with pytest.raises(SystemExit):
        find_job("read_table")


def test_main_writes_result(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "overview")
    main(["catalog_overview", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).count() == 1


def test_main_passes_search_text_nutrient_and_limit(spark, data_dir):
    root, tables = tempfile.mkdtemp(prefix="run-", dir="/tmp"), os.path.join(data_dir, "sf0.001")
    main(["search_foods", tables, f"{root}/found", "--query", " RICE ", "--limit", "2"])
    assert spark.read.parquet(f"{root}/found").collect() == catalog_reports.search_foods(spark, tables, "rice", 2).collect()
    main(["top_foods", tables, f"{root}/top", "--metric", "protein", "--limit", "3"])
    top = spark.read.parquet(f"{root}/top").collect()
    assert len(top) == 3 and {row["metric"] for row in top} == {"protein"}


@pytest.mark.parametrize("options", [["--query", "rice"], ["--limit", "-1"], ["--metric", "salt"]])
def test_main_refuses_options_that_a_job_does_not_take(options):
    with pytest.raises(SystemExit):
        main(["cuisine_stats", "tables", "out", *options])
