"""The clean copy of the catalogue and the search box's suggestions."""

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import data_dir
from vitrine.operators import quality
from vitrine.sources.catalog import load_catalog, read_table
from vitrine.sources.cleanup import CLEANED, write_clean_catalogue


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, duck_small, duck_odd):
    return data_dir(request.param), duck_small if request.param == "sf0.001" else duck_odd


def test_cleaning_removes_what_the_reports_find(setup, spark, scratch):
    folder, con = setup
    cat = load_catalog(spark, folder)
    assert_matches_sql(write_clean_catalogue(cat, f"{scratch}/clean"), con, "catalogue_cleanup", "vitrine.sources")
    clean = cat.replace(**{t: read_table(spark, f"{scratch}/clean", t) for t in CLEANED})
    found = [r for r in spark_rows(quality.referential_integrity_report(clean)) if r["relation"].split(".")[0] in CLEANED]
    assert found and not any(r["orphan_refs"] for r in found)
    again = write_clean_catalogue(clean, f"{scratch}/again").collect()
    assert len(again) == len(CLEANED) and all(r["rows_removed"] == r["rows_changed"] == 0 for r in again)
    for table in CLEANED:
        assert_same_rows(spark_rows(read_table(spark, f"{scratch}/again", table)), spark_rows(clean.table(table)))
