"""A first copy that was stopped part-way is not taken for the whole table."""

from conftest import data_dir
from setlist.schemas import SPECS
from setlist.sources.files import read_source
from setlist.sources.warehouse import Warehouse


def test_part_copied_fact_table_is_copied_again(spark, scratch):
    spec, warehouse = SPECS["fact_track_popularity"], Warehouse(spark, scratch)
    rows = read_source(spark, data_dir("sf0.001"), spec)
    rows.limit(20).write.partitionBy("date").parquet(warehouse.path(spec.name))
    assert not warehouse.exists(spec)
    warehouse.replace(spec, rows)
    assert warehouse.exists(spec) and warehouse.read(spec).count() == rows.count()
