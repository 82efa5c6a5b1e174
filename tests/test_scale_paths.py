"""Results stay exact on the plans a large cluster would pick: no automatic broadcast
of growing tables (sort-merge joins) and adaptive skew splitting of hot partitions."""

import pytest

LARGE_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def large_cluster(spark):
    before = {k: spark.conf.get(k, None) for k in LARGE_CLUSTER}
    for k, v in LARGE_CLUSTER.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_client_partition_is_split_and_results_exact(large_cluster):
    from pyspark.sql import functions as F

    from vitrina.plans.star import sales_lines
    spark = large_cluster
    # split targets small enough for the few kilobytes a hot partition holds here
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    # made-up data for the test: client 1 places a third of all orders
    n = 60000
    ventas = spark.range(n).select(
        F.col("id").alias("venta_id"), F.lit(1).cast("long").alias("almacen_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("long").alias("cliente_id"),
        F.current_timestamp().alias("fecha_venta"), F.lit("X").alias("metodo_pago"),
        F.lit("COMPLETADA").alias("estado_venta"))
    lines = spark.range(3 * n).select(
        F.col("id").alias("detalle_venta_id"), (F.col("id") % n).alias("venta_id"),
        F.lit(1).cast("long").alias("producto_id"), F.lit(1).alias("cantidad"),
        F.lit(1).cast("decimal(12,2)").alias("monto_total"))
    clientes = spark.range(1, 1000).select(
        F.col("id").alias("cliente_id"), *[F.lit(1).cast("long").alias(c) for c in
                                           ("provincia_id", "canton_id", "distrito_id")],
        F.current_timestamp().alias("fecha_primer_compra"))
    per_order = sales_lines(lines, ventas, clientes).groupBy("venta_id").agg(F.sum("monto_total").alias("s"))
    rows = per_order.collect()
    assert len(rows) == n and all(float(r["s"]) == 3.0 for r in rows)
    assert "skew=true" in per_order._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", LARGE_CLUSTER[
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"])
