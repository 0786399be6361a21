from geotrend.sinks import versioned as V


def test_changes_end_with_the_next_version(spark, tmp_path):
    root, row = str(tmp_path / "table"), spark.createDataFrame([(1,)], "n int")
    V.write_version(row, root)
    V.write_change(row, root)
    assert len(V.changes_since(spark, root)) == 1
    V.write_version(row, root)
    assert V.changes_since(spark, root) == []
