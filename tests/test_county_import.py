"""Importing the county list: columns by header, and a failed import leaves the list in use."""

import pytest
from pyspark.errors import AnalysisException

from statefold.plans.master import clean_county_lookup, county_list, import_county_list


def _file(folder, name, text):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def test_import_replaces_the_list_and_failures_keep_it(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    spark.createDataFrame([(1, "old", "1", "s", "1", "No")], "row_ord long, county string, state_id string, state string, fips string, is_appalachian string").write.parquet(f"{data_dir}/county_lookup.parquet")
    assert county_list(spark, data_dir).first().county == "old"

    # Made-up file: other column order, further columns with clashing names, repeated and empty records.
    text = 'row_ord,FIPS,State ID,county,COUNTY,STATE\n7,01,1,x," two\r\nlines ",Ohio\n,,,,,\n7,01,1,x," two\r\nlines ",Ohio\n9,N/A,12.0,x,é,\\"\n'
    rows = import_county_list(spark, _file(tmp_path, "list.csv", text), data_dir).orderBy("row_ord").collect()
    two = (" two\r\nlines ", "1", "Ohio", "01", None)
    assert [tuple(r) for r in rows] == [(1, *two), (2, *[None] * 5), (3, *two), (4, "é", "12.0", '\\"', None, None)]
    assert clean_county_lookup(spark, data_dir).count() == 3

    with pytest.raises(ValueError, match="State ID"):
        import_county_list(spark, _file(tmp_path, "bad.csv", "COUNTY,FIPS\na,1\n"), data_dir)
    with pytest.raises(AnalysisException):
        import_county_list(spark, str(tmp_path / "none.csv"), data_dir)
    assert county_list(spark, data_dir).count() == 4
