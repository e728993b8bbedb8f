"""Jobs that replace a table under a fixed name, or append to a stored one."""

from __future__ import annotations

from furrow import jobs
from furrow.session import fresh_dir
from furrow.sources.tables import save_named


def test_a_second_run_replaces_the_report(spark, small, odd):
    jobs.orders_by_address(spark, small)
    second = jobs.orders_by_address(spark, odd)
    want = jobs.orders_by_address.rows(spark, odd)
    for got in (second, spark.table("gold_orders_by_address")):
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert [t.name for t in spark.catalog.listTables()].count("gold_orders_by_address") == 1


def test_a_table_may_be_replaced_by_what_it_holds_and_by_other_columns(spark):
    numbers = save_named(spark.range(5), "replaced_numbers", fresh_dir(spark, "numbers"))
    save_named(numbers.union(spark.range(2)), "replaced_numbers", fresh_dir(spark, "numbers"))
    assert spark.table("replaced_numbers").count() == 7
    save_named(spark.table("replaced_numbers").selectExpr("id", "'x' as letter"), "replaced_numbers", fresh_dir(spark, "numbers"))
    assert spark.table("replaced_numbers").columns == ["id", "letter"] and spark.table("replaced_numbers").count() == 7


def test_the_address_cycle_writes_its_queue(spark, small):
    stored = jobs.silver_addresses_dlq_cycle(spark, small)
    queue = spark.table("silver_addresses_dlq")
    assert stored.count() == spark.table("silver_addresses").count() and queue.filter("is_processed").count() > 0
    assert stored.join(queue, "id").isEmpty()


def test_known_addresses_are_not_enriched_again(spark, small, odd):
    path = fresh_dir(spark, "dimension")
    first = jobs.address_lines_enrich(spark, small, path).count()
    assert jobs.address_lines_enrich(spark, small, path).count() == first
    both = jobs.address_lines_enrich(spark, odd, path)
    assert both.count() > first and both.agg({"id": "max"}).first()[0] == both.select("id").distinct().count() == both.count()
