"""What clients put together: products of one order, and products left in a cart on the web."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import money, pct_half_up
from vitrina.plans.common import valid_lines
from vitrina.plans.star import Star, build_fact_comportamiento_web, pct_sql, star_sql

# Products of a basket whose pairs one task counts at once; larger baskets are cut.
BASKET_PART = 1000

CART_EVENTS = ("ANADIR_CARRITO", "ELIMINAR_CARRITO")


def basket_items(star: Star) -> DataFrame:
    """The different products (producto_id) on the valid lines of each order, returns left out."""
    return valid_lines(star).where("cantidad > 0").select("venta_id", "producto_id").distinct()


def pair_counts(items: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """In how many baskets each pair producto_a < producto_b is.

    The products of a basket are dealt into parts of about ``part``, and each two parts are a row of
    their own, so that the pairs of a very large order are spread over many tasks.
    """
    large = items.groupBy("venta_id").count().where(F.col("count") > part).select(
        "venta_id", F.ceil(F.col("count") / part).cast("int").alias("partes"))
    parts = items.join(large, "venta_id", "left").withColumn("partes", F.coalesce("partes", F.lit(1)))
    own = F.pmod(F.xxhash64("producto_id"), F.col("partes")).cast("int")
    dealt = parts.withColumn("p", own).withColumn("otra", F.explode(F.sequence(F.lit(0), F.col("partes") - 1)))
    rows = dealt.groupBy("venta_id", F.least("p", "otra").alias("i"), F.greatest("p", "otra").alias("j")).agg(
        F.collect_list(F.struct("producto_id", "p")).alias("productos"))
    a = rows.select("i", "j", "productos", F.explode("productos").alias("a"))
    others = F.filter("productos", lambda x: (x["producto_id"] > F.col("a.producto_id")) & ((F.col("i") == F.col("j")) | (x["p"] != F.col("a.p"))))
    pairs = a.select(F.col("a.producto_id").alias("producto_a"), F.explode(F.transform(others, lambda x: x["producto_id"])).alias("producto_b"))
    return pairs.groupBy("producto_a", "producto_b").agg(F.count("*").alias("ordenes_juntas"))


def products_together(star: Star) -> DataFrame:
    """Every pair of products that some order has: support, confidence both ways, and lift."""
    items = basket_items(star)
    orders = items.groupBy("producto_id").agg(F.count("*").alias("n"))
    baskets = items.agg(F.countDistinct("venta_id")).scalar()
    side = lambda x: orders.select(F.col("producto_id").alias(f"producto_{x}"), F.col("n").alias(f"ordenes_{x}"))
    both = pair_counts(items).join(side("a"), "producto_a").join(side("b"), "producto_b")
    n, a, b, total = (F.col(x).cast("double") for x in ("ordenes_juntas", "ordenes_a", "ordenes_b", "canastas"))
    return both.withColumn("canastas", baskets).select(
        "producto_a", "producto_b", "ordenes_juntas", "ordenes_a", "ordenes_b", (n / total).alias("soporte"),
        (n / a).alias("confianza_ab"), (n / b).alias("confianza_ba"), (n / total / (a / total * (b / total))).alias("lift"))


def abandoned_carts(star: Star) -> DataFrame:
    """For each product ever put in a cart: sessions that took it out, bought, or left it there, and its value.

    The last cart event of a session and product decides, found as the largest (number, id) of a hash
    aggregate. A session that bought anything counts as sold.
    """
    events = build_fact_comportamiento_web(star.src.eventos_web, keep=("codigo_sesion",), texts=("tipo_evento",))
    cart = F.col("tipo_evento").isin(*CART_EVENTS) & F.col("producto_id").isNotNull()
    added = F.col("tipo_evento") == CART_EVENTS[0]
    seen = events.groupBy("codigo_sesion", F.when(cart, F.col("producto_id")).alias("producto_id")).agg(
        F.max(F.struct("numero_evento_sesion", "evento_id", added.alias("queda"))).alias("ultimo"),
        F.max(added).alias("agregado"), F.max("genero_venta").alias("vendio"))
    sold = seen.groupBy("codigo_sesion").agg(F.max("vendio").alias("vendio"))
    carts = seen.where("producto_id IS NOT NULL AND agregado").drop("vendio").join(sold, "codigo_sesion")
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    products = carts.groupBy("producto_id").agg(
        F.count("*").alias("sesiones_agregado"), count("NOT ultimo.queda").alias("sesiones_retirado"),
        count("ultimo.queda AND vendio = 1").alias("sesiones_vendido"), count("ultimo.queda AND vendio = 0").alias("sesiones_abandonado"))
    prices = star.src.productos.select("producto_id", "precio_unitario")
    return products.join(prices, "producto_id", "left").select(
        *products.columns, pct_half_up("sesiones_abandonado", "sesiones_agregado").alias("tasa_abandono"),
        money(F.col("precio_unitario") * F.col("sesiones_abandonado")).alias("valor_abandonado"))


# Jobs over an extract folder.

def canasta_productos_job(spark, folder):
    return products_together(Star.from_sources(spark, folder))


def carritos_abandonados_job(spark, folder):
    return abandoned_carts(Star.from_sources(spark, folder))


PRODUCTS_TOGETHER_SQL = star_sql("""
, c AS (SELECT DISTINCT venta_id, producto_id FROM fact_ventas WHERE venta_cancelada = 0 AND cantidad > 0),
n AS (SELECT producto_id, count(*) AS n FROM c GROUP BY producto_id),
t AS (SELECT count(DISTINCT venta_id) AS t FROM c),
p AS (SELECT a.producto_id AS a, b.producto_id AS b, count(*) AS j
      FROM c a JOIN c b ON a.venta_id = b.venta_id AND a.producto_id < b.producto_id GROUP BY ALL)
SELECT a, b, j, x.n, y.n, j / t, j / x.n, j / y.n, (j / t) / ((x.n / t) * (y.n / t))
FROM p JOIN n x ON a = x.producto_id JOIN n y ON b = y.producto_id CROSS JOIN t""")

ABANDONED_CARTS_SQL = star_sql(f"""
, e AS (SELECT f.*, s.codigo_sesion, upper(t.tipo_evento) AS tipo FROM fact_comportamiento_web f
        JOIN dim_sesion s USING (evento_id) JOIN dim_tipo_evento t USING (tipo_evento_id)),
v AS (SELECT codigo_sesion, max(genero_venta) AS vendio FROM e GROUP BY codigo_sesion),
u AS (SELECT codigo_sesion, producto_id, arg_max(tipo, (numero_evento_sesion, evento_id)) AS ultimo
      FROM e WHERE tipo IN ('ANADIR_CARRITO', 'ELIMINAR_CARRITO') AND producto_id IS NOT NULL
      GROUP BY ALL HAVING bool_or(tipo = 'ANADIR_CARRITO')),
r AS (SELECT producto_id, count(*) AS n, count(*) FILTER (WHERE ultimo = 'ELIMINAR_CARRITO') AS fuera,
             count(*) FILTER (WHERE ultimo = 'ANADIR_CARRITO' AND vendio = 1) AS vendido,
             count(*) FILTER (WHERE ultimo = 'ANADIR_CARRITO' AND vendio = 0) AS dejado
      FROM u JOIN v USING (codigo_sesion) GROUP BY producto_id)
SELECT producto_id, n, fuera, vendido, dejado, {pct_sql("dejado", "n")}, CAST(dejado * precio_unitario AS DOUBLE)
FROM r LEFT JOIN productos USING (producto_id)""")
