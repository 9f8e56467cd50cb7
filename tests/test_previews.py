"""Differences between two builds of the published models."""
from conftest import data_dir
from setlist.operators.builds import build_changes
from setlist.plans.models import genre_seed, warehouse_tables
from setlist.plans.previews import compare_model_builds, published_changes


def listed(df):
    return sorted(((r.model_name, tuple(r.key_values), r.change, tuple(r.changed_columns)) for r in df.collect()), key=repr)


def test_rows_pair_up_by_key_with_nulls_equal(spark):
    def build(values):
        return spark.sql(f"select k, n, s, current_timestamp() table_created_at from values {values} v(k, n, s)")

    old = build("('same', 1, array('x')), (null, 1, array('x')), ('gone', 1, null), ('kept null', null, null), ('', 2, null)")
    new = build("('same', 1, array('x')), (null, 2, array('y')), ('new', 1, null), ('kept null', null, null), ('', null, null)")
    assert listed(build_changes(old, new, "m", ["k"])) == sorted(
        [("m", (None,), "changed", ("n", "s")), ("m", ("gone",), "removed", ()), ("m", ("new",), "added", ()), ("m", ("",), "changed", ("n",))],
        key=repr,
    )
    assert build_changes(old, old, "m", ["k"]).isEmpty() and build_changes(old.limit(0), old.limit(0), "m", ["k"]).isEmpty()


def test_a_build_equals_itself(spark, scratch):
    tables = warehouse_tables(spark, data_dir("odd"))
    assert published_changes(tables, tables, genre_seed(spark, data_dir("odd")), scratch).isEmpty()
