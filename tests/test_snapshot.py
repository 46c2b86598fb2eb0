import pytest

from dinegrid.sources.snapshot import snapshot_tables
from dinegrid.sources.tables import TABLES
from tests.oracle import duck


def test_snapshot_profiles_match_source(spark, sf001, tmp_path):
    got = {r.tableName: r for r in snapshot_tables(spark, sf001, str(tmp_path / "snap")).collect()}
    con = duck(sf001)
    assert set(got) == set(TABLES)
    for name in TABLES:
        cols = [c[0] for c in con.execute(f"DESCRIBE {name}").fetchall()]
        nulls = " + ".join(f'count(*) - count("{c}")' for c in cols)
        rows, null_cells = con.execute(f"SELECT count(*), {nulls} FROM {name}").fetchone()
        assert (got[name].rows, got[name].columns, got[name].nullCells) == (rows, len(cols), null_cells)


def test_snapshot_rejects_schema_drift(spark, tmp_path):
    # a made-up table whose stored column type differs from the declared one
    root = tmp_path / "drift"
    spark.createDataFrame([(1, 2, 3)], "orderId int, menuId long, count int").write.parquet(
        str(root / "order_detail.parquet"))
    with pytest.raises(ValueError):
        snapshot_tables(spark, str(root), str(tmp_path / "out"), tables=("order_detail",))
