"""Market tables kept in the warehouse; all rows are invented."""

from __future__ import annotations

from marketlens.plans import market
from marketlens.sources import schemas
from marketlens.sources.warehouse import STATE_COLUMNS, WarehouseTables


def test_states_stay_apart_and_a_new_version_replaces_the_last(spark, tmp_path):
    states = ["OR", "or", "OR ", "", None, "OR"]
    for name in STATE_COLUMNS:
        schema = schemas.TABLE_SCHEMAS[name]
        rows = [] if name not in ("places", "households") else [
            tuple(s if f.name == "state" else "Vexley" if f.name == "city" else None for f in schema.fields) for s in states]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):
        found = [tuple(r) for r in market.market_warehouse(spark, str(tmp_path), f"{tmp_path}/warehouse").collect()]
        counts = {"OR": 2, "or": 1, "OR ": 1, "": 1, None: 1}
        assert len(found) == 10 and set(found) == {(t, s, n) for t in ("places", "households") for s, n in counts.items()}
    wanted = WarehouseTables(spark, str(tmp_path), states=["OR", ""])
    assert sorted(r["state"] for r in wanted.households.collect()) == ["", "OR", "OR"]
