"""Physical plans: pruning, broadcasts, one decode per message, seeded draws."""

from marketlane.functions.seeded import seeded_int
from marketlane.plans import review_jobs, topic_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profit_reads_three_columns(spark, small):
    plan = _plan(review_jobs.profit_by_marketplace(spark, small))
    assert "ReadSchema: struct<marketplace:string,sale_price:double,market_price:double>" in plan
    assert "partial_sum" in plan


def test_enrich_broadcasts_the_product_dimension(spark, small):
    plan = _plan(review_jobs.enrich_with_product(spark, small))
    assert "BroadcastHashJoin" in plan


def test_field_extraction_decodes_once(spark, small):
    plan = _plan(topic_jobs.topic_schema_audit(spark, small))
    assert plan.count("MapInArrow") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shop-reviews-framed)]" in plan


def test_seeded_values_do_not_depend_on_partitioning(spark):
    a = spark.range(0, 5000, numPartitions=1).select("id", seeded_int(9, "x", "id", 1, 6).alias("v"))
    b = spark.range(0, 5000, numPartitions=8).select("id", seeded_int(9, "x", "id", 1, 6).alias("v"))
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r[0]: r[1] for r in a.groupBy("v").count().collect()}
    assert set(counts) == {1, 2, 3, 4, 5, 6} and min(counts.values()) > 700


def test_distinct_reviewers_spread_the_hot_product(spark, small):
    plan = _plan(review_jobs.review_stats_by_product(spark, small))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("product_id" in e and "customer_id" in e for e in exchanges)


def test_invoice_assembly_shuffles_only_by_invoice(spark, small):
    from marketlane.plans import invoice_jobs

    df = invoice_jobs.build_invoices(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("invoice_key" in s for s in shuffles)
    assert plan.count("BroadcastHashJoin") >= 2


PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_jobs_without_payloads_stay_in_the_jvm(spark, small):
    import contextlib
    import io

    from marketlane.plans import catalog_jobs, invoice_jobs

    jobs = [
        review_jobs.profit_by_marketplace, review_jobs.review_stats_by_product, review_jobs.enrich_with_product,
        review_jobs.discount_outliers_by_brand, review_jobs.render_reviews_text, review_jobs.seeded_columns,
        catalog_jobs.clean_catalog, catalog_jobs.catalog_feed_price_diff, catalog_jobs.lenient_cast,
        invoice_jobs.build_invoices, invoice_jobs.build_invoices_drawn_lines, invoice_jobs.json_encode,
        invoice_jobs.top_items_by_revenue, topic_jobs.dedup_redelivered_messages, topic_jobs.late_message_audit,
    ]
    for job in jobs:
        with contextlib.redirect_stdout(io.StringIO()):
            plan = _plan(job(spark, small))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__
