"""A day taken back out of the warehouse leaves the tables as if it had never been loaded."""

from compare import spark_rows
from setlist.operators.merge import key_changes
from setlist.plans.landing import Landed
from setlist.schemas import SPECS


def table(df, spec):
    """Rows by key."""
    at = [spec.columns.index(k) for k in spec.keys]
    return {tuple(r[i] for i in at): r for r in spark_rows(df, spec.columns)}


def test_changes_are_counted_by_key(spark):
    def rows(values):
        return spark.sql(f"select t track_id, cast(d as date) date, p track_popularity, cast(null as timestamp_ntz) last_updated_at from values {values} v(t, d, p)")

    before = rows("('a','2025-09-01',1), ('b','2025-09-01',null), ('c','2025-09-01',3), ('d','2025-09-01',4), ('d','2025-09-01',4)")
    after = rows("('a','2025-09-01',1), ('b','2025-09-01',0), ('d','2025-09-01',4)")
    spec = SPECS["fact_track_popularity"]
    assert tuple(key_changes(before, after, spec).first()) == (spec.name, 1, 2)
    assert tuple(key_changes(before, before, spec).first()) == (spec.name, 0, 0)
