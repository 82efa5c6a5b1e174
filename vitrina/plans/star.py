"""Star schema: eleven dimensions and three facts derived from the source tables.

Every table is a lazy DataFrame. ``Star.from_sources`` derives them from an extract
folder (what the load writes); ``Star.from_warehouse`` reads tables the load already
wrote. Reports only ever see a ``Star``, so they run the same on both.

Rules applied by the load:
* names are Unicode upper case with blanks kept; booleans become 0/1;
* repeated copies of a line, event or search (same id) count once;
* sales lines need an existing order and client; their geography is the client's;
* lookup dimensions (status, payment, device, browser, event type) carry stable keys
  derived from their upper-cased natural key, so facts compute the key from their own
  text (0 for a null status or payment) without joining; a null measure becomes 0.00;
* an order is cancelled when its status contains CANCELAD or ANULAD in any case;
* web events and searches whose device type or browser (or event type) is null
  cannot be keyed and are dropped (and counted by the load).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import as_flag, date_key, upper_keep
from vitrina.operators.copies import one_per_id
from vitrina.operators.keys import stable_key, with_key
from vitrina.operators.lookup import bounded
from vitrina.session import bound_tasks
from vitrina.sources import Sources

DIMENSIONS = (
    "dim_tiempo", "dim_geografia", "dim_producto", "dim_cliente", "dim_almacen", "dim_dispositivo",
    "dim_navegador", "dim_tipo_evento", "dim_estado_venta", "dim_metodo_pago", "dim_sesion",
)
FACTS = ("fact_ventas", "fact_comportamiento_web", "fact_busquedas")
STAR_TABLES = DIMENSIONS + FACTS

# Kind of every browser seen.
BROWSER_KIND = "Web"

# Year before which a stored purchase date is a placeholder, not a date.
FIRST_VALID_YEAR = 1753

# Column by which the largest written tables are split into months.
MONTH = "mes_key"

# Keys of members that had to make room for others, by the hash of the member.
Moved = dict[int, int] | None

_MEASURES_ZERO_WHEN_NULL = (
    "precio_unitario", "costo_unitario", "descuento_porcentaje", "descuento_monto",
    "subtotal", "impuesto", "monto_total", "margen",
)


def build_dim_tiempo(tiempo: DataFrame) -> DataFrame:
    upper_cols = {"DIA_SEM_ABRV", "DIA_SEM_NOMBRE", "MES_NOMBRE", "MES_CAL_ABRV", "ANIO_MES_CAL_DESCR"}
    cols = []
    for name in tiempo.columns:
        if name in upper_cols:
            cols.append(upper_keep(name).alias(name))
        elif name == "ANIO_MES_CAL_NUM":
            cols.append(F.regexp_replace(name, "-", "").cast("int").alias(name))
        else:
            cols.append(F.col(name))
    return tiempo.select(*cols)


def build_dim_geografia(distritos: DataFrame, provincias: DataFrame, cantones: DataFrame) -> DataFrame:
    """District rows with their province and canton names.

    District ids are unique in the source and province/canton ids are unique in theirs,
    so each (province, canton, district) triple occurs once without a distinct.
    """
    d = distritos.select("provincia_id", "canton_id", "distrito_id", "nombre_distrito")
    p = provincias.select(F.col("provincia_id").alias("p_id"), "nombre_provincia")
    c = cantones.select(F.col("canton_id").alias("c_id"), "nombre_canton")
    joined = d.join(bounded(p), d.provincia_id == p.p_id).join(bounded(c), d.canton_id == c.c_id)
    return joined.select(
        "provincia_id", "canton_id", "distrito_id",
        upper_keep("nombre_provincia").alias("provincia"),
        upper_keep("nombre_canton").alias("canton"),
        upper_keep("nombre_distrito").alias("distrito"),
    )


def build_dim_producto(productos: DataFrame, categorias: DataFrame) -> DataFrame:
    cat = categorias.select(F.col("categoria_id").alias("cat_id"), "nombre_categoria")
    joined = productos.join(bounded(cat), productos.categoria_id == cat.cat_id)
    return joined.select(
        "producto_id",
        upper_keep("codigo_producto").alias("codigo_producto"),
        upper_keep("nombre_producto").alias("nombre_producto"),
        "categoria_id",
        upper_keep("nombre_categoria").alias("categoria"),
        "descripcion",
        upper_keep("marca").alias("marca"),
        "precio_unitario", "costo_unitario",
        as_flag("activo").alias("activo"),
        "fecha_creacion", "fecha_actualizacion",
    )


def _valid_date(c: str) -> F.Column:
    return F.when(F.year(c) >= FIRST_VALID_YEAR, F.col(c))


def build_dim_cliente(clientes: DataFrame, provincias: DataFrame, cantones: DataFrame,
                      distritos: DataFrame) -> DataFrame:
    p = provincias.select(F.col("provincia_id").alias("p_id"), "nombre_provincia")
    c = cantones.select(F.col("canton_id").alias("c_id"), "nombre_canton")
    d = distritos.select(F.col("distrito_id").alias("d_id"), "nombre_distrito")
    joined = (
        clientes.join(bounded(p), clientes.provincia_id == p.p_id)
        .join(bounded(c), clientes.canton_id == c.c_id)
        .join(bounded(d), clientes.distrito_id == d.d_id)
    )
    return joined.select(
        "cliente_id",
        upper_keep("nombre_cliente").alias("nombre_cliente"),
        upper_keep("apellido_cliente").alias("apellido_cliente"),
        upper_keep("correo_electronico").alias("correo_electronico"),
        "telefono", "numero_cedula", "provincia_id", "canton_id", "distrito_id",
        upper_keep("nombre_provincia").alias("provincia"),
        upper_keep("nombre_canton").alias("canton"),
        upper_keep("nombre_distrito").alias("distrito"),
        "direccion", "fecha_creacion",
        _valid_date("fecha_primer_compra").alias("fecha_primer_compra"),
        _valid_date("fecha_ultimo_compra").alias("fecha_ultimo_compra"),
        as_flag("activo").alias("activo"),
    )


def build_dim_almacen(almacenes: DataFrame) -> DataFrame:
    return almacenes.select(
        "almacen_id",
        upper_keep("codigo_almacen").alias("codigo_almacen"),
        upper_keep("nombre_almacen").alias("nombre_almacen"),
        upper_keep("tipo_almacen").alias("tipo_almacen"),
        upper_keep("responsable_almacen").alias("responsable"),
        "provincia_id", "canton_id", "distrito_id", "direccion", "telefono",
        F.col("correo_electronico").alias("correo"),
        "latitud", "longitud",
        as_flag("activo").alias("activo"),
        "fecha_apertura",
    )


def _device_triples(df: DataFrame) -> DataFrame:
    return df.where(F.col("tipo_dispositivo").isNotNull()).select(
        upper_keep("tipo_dispositivo").alias("tipo_dispositivo"),
        upper_keep("dispositivo").alias("dispositivo"),
        upper_keep("sistema_operativo").alias("sistema_operativo"),
    )


def build_dim_dispositivo(eventos_web: DataFrame, busquedas_web: DataFrame, moved: Moved = None) -> DataFrame:
    triples = _device_triples(eventos_web).union(_device_triples(busquedas_web)).distinct()
    return with_key(triples, "dispositivo_id", ["tipo_dispositivo", "dispositivo", "sistema_operativo"], moved)


def build_dim_navegador(eventos_web: DataFrame, busquedas_web: DataFrame, moved: Moved = None) -> DataFrame:
    def names(df: DataFrame) -> DataFrame:
        return df.where(F.col("navegador").isNotNull()).select(upper_keep("navegador").alias("navegador"))

    browsers = names(eventos_web).union(names(busquedas_web)).distinct()
    browsers = browsers.withColumn("tipo_navegador", F.lit(BROWSER_KIND))
    return with_key(browsers, "navegador_id", ["navegador"], moved)


def event_category(event_type: F.Column) -> F.Column:
    """Whether an event type is a transaction or navigation."""
    return F.when(event_type.contains("VENTA") | event_type.contains("COMPRA"), F.lit("Transacción")).otherwise(F.lit("Navegación"))


def build_dim_tipo_evento(eventos_web: DataFrame, moved: Moved = None) -> DataFrame:
    types = eventos_web.where(F.col("tipo_evento").isNotNull()).select(
        upper_keep("tipo_evento").alias("tipo_evento")).distinct()
    t = F.col("tipo_evento")
    types = types.select(
        "tipo_evento",
        event_category(t).alias("categoria_evento"),
        F.lit(None).cast("string").alias("descripcion"),
        F.when(t.contains("COMPLETADA"), 1).otherwise(0).alias("es_conversion"),
    )
    return with_key(types, "tipo_evento_id", ["tipo_evento"], moved)


def build_dim_estado_venta(ventas: DataFrame, moved: Moved = None) -> DataFrame:
    states = ventas.where(F.col("estado_venta").isNotNull()).select(
        upper_keep("estado_venta").alias("estado_venta")).distinct()
    s = F.col("estado_venta")
    states = states.select(
        "estado_venta",
        F.lit(None).cast("string").alias("descripcion"),
        F.when(s.contains("CANCELADA") | s.contains("ANULADA"), 0).otherwise(1).alias("es_exitosa"),
    )
    return with_key(states, "estado_venta_id", ["estado_venta"], moved)


def build_dim_metodo_pago(ventas: DataFrame, moved: Moved = None) -> DataFrame:
    methods = ventas.where(F.col("metodo_pago").isNotNull()).select(
        upper_keep("metodo_pago").alias("metodo_pago")).distinct()
    m = F.col("metodo_pago")
    methods = methods.select(
        "metodo_pago",
        F.lit(None).cast("string").alias("descripcion"),
        F.when(m.contains("TARJETA"), F.lit("Tarjeta"))
        .when(m.contains("SINPE") | m.contains("TRANSFERENCIA"), F.lit("Transferencia"))
        .otherwise(F.lit("Digital")).alias("tipo_pago"),
    )
    return with_key(methods, "metodo_pago_id", ["metodo_pago"], moved)


def build_dim_sesion(eventos_web: DataFrame) -> DataFrame:
    return eventos_web.select("evento_id", "codigo_sesion", "fecha_hora_evento").dropDuplicates(
        ["evento_id", "codigo_sesion", "fecha_hora_evento"])


def is_cancelled(status: F.Column) -> F.Column:
    """An order status meaning cancelled or voided, in any case; null is not cancelled."""
    up = F.upper(status)
    return F.when(up.contains("CANCELAD") | up.contains("ANULAD"), 1).otherwise(0)


def sales_lines(detalles_venta: DataFrame, ventas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Source lines with their order and client, one row per line id (copies removed).

    The line table is the largest input and is shuffled once: hash-partitioned on
    ``venta_id``, its copies are removed per (venta_id, detalle_venta_id) (copies share
    both) with a hash aggregate over numeric columns, and the join to the orders reuses
    the same partitioning.
    """
    orders = ventas.select(
        "venta_id", "almacen_id", F.col("cliente_id").alias("v_cliente_id"), "fecha_venta",
        "metodo_pago", "estado_venta")
    lines = detalles_venta.repartition("venta_id").dropDuplicates(["venta_id", "detalle_venta_id"])
    lines = lines.join(orders, "venta_id")
    clients = clientes.select(
        F.col("cliente_id").alias("c_cliente_id"), "provincia_id", "canton_id", "distrito_id",
        F.col("fecha_primer_compra").alias("c_primer_compra"))
    return lines.join(clients, lines.v_cliente_id == clients.c_cliente_id)


def build_fact_ventas(lines: DataFrame, moved: dict[str, dict[int, int]] = {}, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales fact rows from joined lines; status and payment keys come from the text itself.

    ``keep`` names columns of the lines to carry along.
    """
    measures = [F.coalesce(F.col(m), F.lit(0).cast(lines.schema[m].dataType)).alias(m) for m in _MEASURES_ZERO_WHEN_NULL]
    status, method = upper_keep("estado_venta"), upper_keep("metodo_pago")
    return lines.select(
        date_key("fecha_venta").alias("tiempo_key"),
        "producto_id",
        F.col("v_cliente_id").alias("cliente_id"),
        "provincia_id", "canton_id", "distrito_id", "almacen_id",
        F.when(status.isNotNull(), stable_key(status, moved=moved.get("dim_estado_venta"))).otherwise(F.lit(0)).alias("estado_venta_id"),
        F.when(method.isNotNull(), stable_key(method, moved=moved.get("dim_metodo_pago"))).otherwise(F.lit(0)).alias("metodo_pago_id"),
        "venta_id", "detalle_venta_id",
        F.coalesce("cantidad", F.lit(0)).cast("int").alias("cantidad"),
        *measures,
        F.when(F.col("fecha_venta") == F.col("c_primer_compra"), 1).otherwise(0).alias("es_primera_compra"),
        is_cancelled(F.col("estado_venta")).alias("venta_cancelada"),
        *keep,
    )


def device_key(moved: dict[str, dict[int, int]] = {}) -> F.Column:
    return stable_key(upper_keep("tipo_dispositivo"), upper_keep("dispositivo"), upper_keep("sistema_operativo"),
                      moved=moved.get("dim_dispositivo"))


def browser_key(moved: dict[str, dict[int, int]] = {}) -> F.Column:
    return stable_key(upper_keep("navegador"), moved=moved.get("dim_navegador"))


def web_events_keyable(eventos_web: DataFrame) -> DataFrame:
    """Events that can be keyed: device type, browser and event type present."""
    return eventos_web.where(
        F.col("tipo_dispositivo").isNotNull() & F.col("navegador").isNotNull() & F.col("tipo_evento").isNotNull())


def build_fact_comportamiento_web(eventos_web: DataFrame, deduplicate: bool = True,
                                  keep: tuple[str, ...] = (), texts: tuple[str, ...] = (),
                                  moved: dict[str, dict[int, int]] = {}) -> DataFrame:
    """Web-event fact rows; keys are computed from the event's own values (no lookup join).

    ``keep`` names source columns to carry along, ``texts`` those to carry in upper case. Copies agree
    in them, so they join the id as grouping keys, which keeps the removal of copies a hash aggregate.
    """
    fact = web_events_keyable(eventos_web).select(
        date_key("fecha_hora_evento").alias("tiempo_key"),
        "cliente_id", "producto_id",
        device_key(moved).alias("dispositivo_id"),
        browser_key(moved).alias("navegador_id"),
        stable_key(upper_keep("tipo_evento"), moved=moved.get("dim_tipo_evento")).alias("tipo_evento_id"),
        "evento_id",
        F.col("numero_evento_en_sesion").alias("numero_evento_sesion"),
        "venta_id", "tiempo_pagina_segundos",
        F.lit(1).alias("eventos_sesion"),
        as_flag("cliente_reconocido").alias("cliente_reconocido"),
        as_flag("genero_venta").alias("genero_venta"),
        *keep, *(upper_keep(x).alias(x) for x in texts),
    )
    return one_per_id(fact, "evento_id", *keep, *texts) if deduplicate else fact


def build_fact_busquedas(busquedas_web: DataFrame, texts: tuple[str, ...] = (), moved: dict[str, dict[int, int]] = {},
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Search fact rows; ``keep`` and ``texts`` are carried along as for web events."""
    searches = busquedas_web.where(F.col("tipo_dispositivo").isNotNull() & F.col("navegador").isNotNull())
    fact = searches.select(
        date_key("fecha_hora_busqueda").alias("tiempo_key"),
        "cliente_id",
        F.col("producto_visualizado_id").alias("producto_id"),
        device_key(moved).alias("dispositivo_id"),
        browser_key(moved).alias("navegador_id"),
        "busqueda_id", "venta_id", "cantidad_resultados",
        F.lit(1).alias("total_busquedas"),
        as_flag("cliente_reconocido").alias("cliente_reconocido"),
        as_flag("genero_venta").alias("genero_venta"),
        *keep, *(upper_keep(x).alias(x) for x in texts),
    )
    return one_per_id(fact, "busqueda_id", *keep, *texts)


def read_written(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A written star table without the column that tells its months apart."""
    return spark.read.parquet(f"{warehouse}/{name}").drop(MONTH)


class Star:
    """The star schema as lazy DataFrames."""

    def __init__(self, spark: SparkSession, sources: Sources | None = None, warehouse: str | None = None,
                 moved_keys: dict[str, dict[int, int]] | None = None):
        bound_tasks(spark, sources.growing_bytes if sources else 0)
        self.spark = spark
        self.sources = sources
        self.warehouse = warehouse
        self.moved_keys = moved_keys or {}  # by dimension: keys of members that couldn't keep theirs

    @classmethod
    def from_sources(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(spark, sources=Sources(spark, folder))

    @classmethod
    def from_warehouse(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(spark, warehouse=folder.rstrip("/"))

    def dated(self, start: dt.date | None = None, end: dt.date | None = None) -> "Star":
        """The star with bounds on the dates of its sources, from ``start`` up to before ``end``."""
        if self.sources is None or start is None and end is None:
            return self
        return Star(self.spark, self.sources.dated(start, end), moved_keys=self.moved_keys)

    def _written(self, name: str) -> DataFrame | None:
        if self.warehouse is None:
            return None
        return read_written(self.spark, self.warehouse, name)

    def table(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise ValueError(f"unknown star table {name!r}")
        return getattr(self, name)

    @property
    def src(self) -> Sources:
        if self.sources is None:
            raise ValueError("this star reads written tables and has no sources")
        return self.sources

    @cached_property
    def dim_tiempo(self) -> DataFrame:
        return self._written("dim_tiempo") or build_dim_tiempo(self.src.tiempo)

    @cached_property
    def dim_geografia(self) -> DataFrame:
        return self._written("dim_geografia") or build_dim_geografia(
            self.src.distritos, self.src.provincias, self.src.cantones)

    @cached_property
    def dim_producto(self) -> DataFrame:
        return self._written("dim_producto") or build_dim_producto(self.src.productos, self.src.categorias)

    @cached_property
    def dim_cliente(self) -> DataFrame:
        return self._written("dim_cliente") or build_dim_cliente(
            self.src.clientes, self.src.provincias, self.src.cantones, self.src.distritos)

    @cached_property
    def dim_almacen(self) -> DataFrame:
        return self._written("dim_almacen") or build_dim_almacen(self.src.almacenes)

    @cached_property
    def dim_dispositivo(self) -> DataFrame:
        return self._written("dim_dispositivo") or build_dim_dispositivo(
            self.src.eventos_web, self.src.busquedas_web, self.moved_keys.get("dim_dispositivo"))

    @cached_property
    def dim_navegador(self) -> DataFrame:
        return self._written("dim_navegador") or build_dim_navegador(
            self.src.eventos_web, self.src.busquedas_web, self.moved_keys.get("dim_navegador"))

    @cached_property
    def dim_tipo_evento(self) -> DataFrame:
        return self._written("dim_tipo_evento") or build_dim_tipo_evento(self.src.eventos_web, self.moved_keys.get("dim_tipo_evento"))

    @cached_property
    def dim_estado_venta(self) -> DataFrame:
        return self._written("dim_estado_venta") or build_dim_estado_venta(self.src.ventas, self.moved_keys.get("dim_estado_venta"))

    @cached_property
    def dim_metodo_pago(self) -> DataFrame:
        return self._written("dim_metodo_pago") or build_dim_metodo_pago(self.src.ventas, self.moved_keys.get("dim_metodo_pago"))

    @cached_property
    def dim_sesion(self) -> DataFrame:
        return self._written("dim_sesion") or build_dim_sesion(self.src.eventos_web)

    @cached_property
    def fact_ventas(self) -> DataFrame:
        written = self._written("fact_ventas")
        if written is not None:
            return written
        return build_fact_ventas(sales_lines(self.src.detalles_venta, self.src.ventas, self.src.clientes), self.moved_keys)

    @cached_property
    def fact_comportamiento_web(self) -> DataFrame:
        return self._written("fact_comportamiento_web") or build_fact_comportamiento_web(
            self.src.eventos_web, moved=self.moved_keys)

    @cached_property
    def fact_busquedas(self) -> DataFrame:
        return self._written("fact_busquedas") or build_fact_busquedas(self.src.busquedas_web, moved=self.moved_keys)

    def events_with(self, *texts: str) -> DataFrame:
        """Web events with names of their device, browser or event type.

        Source events hold the names themselves; written facts look them up by key.
        """
        if self.sources is not None:
            return build_fact_comportamiento_web(self.src.eventos_web, texts=texts)
        return self._named(self.fact_comportamiento_web, texts)

    def searches_with(self, *texts: str) -> DataFrame:
        """Searches with names of their device or browser, as for web events."""
        if self.sources is not None:
            return build_fact_busquedas(self.src.busquedas_web, texts=texts)
        return self._named(self.fact_busquedas, texts)

    def _named(self, fact: DataFrame, texts: tuple[str, ...]) -> DataFrame:
        for name in ("dispositivo", "navegador", "tipo_evento"):
            members = self.table(f"dim_{name}")
            wanted = [x for x in texts if x in members.columns]
            if wanted:
                fact = fact.join(members.select(f"{name}_id", *wanted), f"{name}_id")
        return fact


# Reference SQL (DuckDB dialect) of the star tables over the source tables registered
# as views under their own names; reports' reference SQL is written on top of these
# common table expressions. Session time zone must be UTC. The reference numbers
# lookup members by rank instead of hashing them: reports never show those keys, and
# tables that carry them are compared through their natural keys (``natural_view``).
STAR_SQL_CTES = """
dim_tiempo AS (
  SELECT ID_FECHA, FECHA_CAL, DIA_CAL, DIA_SEM_NUM, upper(DIA_SEM_ABRV) AS DIA_SEM_ABRV,
         upper(DIA_SEM_NOMBRE) AS DIA_SEM_NOMBRE, MES_CAL, upper(MES_NOMBRE) AS MES_NOMBRE,
         upper(MES_CAL_ABRV) AS MES_CAL_ABRV, MES_CAL_FECHA_INIC, MES_CAL_FECHA_FIN, ANIO_CAL,
         ANIO_CAL_FECHA_INIC, ANIO_CAL_FECHA_FIN, CAST(replace(ANIO_MES_CAL_NUM, '-', '') AS INTEGER) AS ANIO_MES_CAL_NUM,
         upper(ANIO_MES_CAL_DESCR) AS ANIO_MES_CAL_DESCR, TRIMESTRE, SEM_CAL_NUM, FECHA_INIC_SEM, FECHA_FIN_SEM
  FROM tiempo),
dim_geografia AS (
  SELECT DISTINCT d.provincia_id, d.canton_id, d.distrito_id, upper(p.nombre_provincia) AS provincia,
         upper(c.nombre_canton) AS canton, upper(d.nombre_distrito) AS distrito
  FROM distritos d JOIN provincias p ON d.provincia_id = p.provincia_id JOIN cantones c ON d.canton_id = c.canton_id),
dim_producto AS (
  SELECT p.producto_id, upper(p.codigo_producto) AS codigo_producto, upper(p.nombre_producto) AS nombre_producto,
         p.categoria_id, upper(c.nombre_categoria) AS categoria, p.descripcion, upper(p.marca) AS marca,
         p.precio_unitario, p.costo_unitario, CAST(p.activo AS INTEGER) AS activo, p.fecha_creacion,
         p.fecha_actualizacion
  FROM productos p JOIN categorias c ON p.categoria_id = c.categoria_id),
dim_cliente AS (
  SELECT c.cliente_id, upper(c.nombre_cliente) AS nombre_cliente, upper(c.apellido_cliente) AS apellido_cliente,
         upper(c.correo_electronico) AS correo_electronico, c.telefono, c.numero_cedula, c.provincia_id,
         c.canton_id, c.distrito_id, upper(p.nombre_provincia) AS provincia, upper(k.nombre_canton) AS canton,
         upper(d.nombre_distrito) AS distrito, c.direccion, c.fecha_creacion,
         CASE WHEN year(c.fecha_primer_compra) >= 1753 THEN c.fecha_primer_compra END AS fecha_primer_compra,
         CASE WHEN year(c.fecha_ultimo_compra) >= 1753 THEN c.fecha_ultimo_compra END AS fecha_ultimo_compra,
         CAST(c.activo AS INTEGER) AS activo
  FROM clientes c JOIN provincias p ON c.provincia_id = p.provincia_id
  JOIN cantones k ON c.canton_id = k.canton_id JOIN distritos d ON c.distrito_id = d.distrito_id),
dim_almacen AS (
  SELECT almacen_id, upper(codigo_almacen) AS codigo_almacen, upper(nombre_almacen) AS nombre_almacen,
         upper(tipo_almacen) AS tipo_almacen, upper(responsable_almacen) AS responsable, provincia_id, canton_id,
         distrito_id, direccion, telefono, correo_electronico AS correo, latitud, longitud,
         CAST(activo AS INTEGER) AS activo, fecha_apertura
  FROM almacenes),
dev_union AS (
  SELECT upper(tipo_dispositivo) AS tipo_dispositivo, upper(dispositivo) AS dispositivo,
         upper(sistema_operativo) AS sistema_operativo FROM eventos_web WHERE tipo_dispositivo IS NOT NULL
  UNION
  SELECT upper(tipo_dispositivo), upper(dispositivo), upper(sistema_operativo)
  FROM busquedas_web WHERE tipo_dispositivo IS NOT NULL),
dim_dispositivo AS (
  SELECT CAST(row_number() OVER (ORDER BY tipo_dispositivo NULLS FIRST, dispositivo NULLS FIRST,
                                 sistema_operativo NULLS FIRST) AS INTEGER) AS dispositivo_id, *
  FROM dev_union),
nav_union AS (
  SELECT upper(navegador) AS navegador FROM eventos_web WHERE navegador IS NOT NULL
  UNION SELECT upper(navegador) FROM busquedas_web WHERE navegador IS NOT NULL),
dim_navegador AS (
  SELECT CAST(row_number() OVER (ORDER BY navegador) AS INTEGER) AS navegador_id, navegador,
         'Web' AS tipo_navegador FROM nav_union),
tipo_union AS (SELECT DISTINCT upper(tipo_evento) AS tipo_evento FROM eventos_web WHERE tipo_evento IS NOT NULL),
dim_tipo_evento AS (
  SELECT CAST(row_number() OVER (ORDER BY tipo_evento) AS INTEGER) AS tipo_evento_id, tipo_evento,
         CASE WHEN tipo_evento LIKE '%VENTA%' OR tipo_evento LIKE '%COMPRA%' THEN 'Transacción'
              ELSE 'Navegación' END AS categoria_evento,
         CAST(NULL AS VARCHAR) AS descripcion,
         CASE WHEN tipo_evento LIKE '%COMPLETADA%' THEN 1 ELSE 0 END AS es_conversion
  FROM tipo_union),
estado_union AS (SELECT DISTINCT upper(estado_venta) AS estado_venta FROM ventas WHERE estado_venta IS NOT NULL),
dim_estado_venta AS (
  SELECT CAST(row_number() OVER (ORDER BY estado_venta) AS INTEGER) AS estado_venta_id, estado_venta,
         CAST(NULL AS VARCHAR) AS descripcion,
         CASE WHEN estado_venta LIKE '%CANCELADA%' OR estado_venta LIKE '%ANULADA%' THEN 0 ELSE 1 END AS es_exitosa
  FROM estado_union),
metodo_union AS (SELECT DISTINCT upper(metodo_pago) AS metodo_pago FROM ventas WHERE metodo_pago IS NOT NULL),
dim_metodo_pago AS (
  SELECT CAST(row_number() OVER (ORDER BY metodo_pago) AS INTEGER) AS metodo_pago_id, metodo_pago,
         CAST(NULL AS VARCHAR) AS descripcion,
         CASE WHEN metodo_pago LIKE '%TARJETA%' THEN 'Tarjeta'
              WHEN metodo_pago LIKE '%SINPE%' OR metodo_pago LIKE '%TRANSFERENCIA%' THEN 'Transferencia'
              ELSE 'Digital' END AS tipo_pago
  FROM metodo_union),
dim_sesion AS (SELECT DISTINCT evento_id, codigo_sesion, fecha_hora_evento FROM eventos_web),
lineas AS (SELECT DISTINCT * FROM detalles_venta),
fact_ventas AS (
  SELECT CAST(year(v.fecha_venta) * 10000 + month(v.fecha_venta) * 100 + day(v.fecha_venta) AS INTEGER) AS tiempo_key,
         l.producto_id, v.cliente_id, c.provincia_id, c.canton_id, c.distrito_id, v.almacen_id,
         COALESCE(e.estado_venta_id, 0) AS estado_venta_id, COALESCE(m.metodo_pago_id, 0) AS metodo_pago_id,
         l.venta_id, l.detalle_venta_id, l.cantidad,
         COALESCE(l.precio_unitario, 0) AS precio_unitario, COALESCE(l.costo_unitario, 0) AS costo_unitario,
         COALESCE(l.descuento_porcentaje, 0) AS descuento_porcentaje,
         COALESCE(l.descuento_monto, 0) AS descuento_monto, COALESCE(l.subtotal, 0) AS subtotal,
         COALESCE(l.impuesto, 0) AS impuesto, COALESCE(l.monto_total, 0) AS monto_total,
         COALESCE(l.margen, 0) AS margen,
         CASE WHEN v.fecha_venta = c.fecha_primer_compra THEN 1 ELSE 0 END AS es_primera_compra,
         CASE WHEN upper(v.estado_venta) LIKE '%CANCELAD%' OR upper(v.estado_venta) LIKE '%ANULAD%' THEN 1 ELSE 0 END
           AS venta_cancelada
  FROM lineas l JOIN ventas v ON l.venta_id = v.venta_id JOIN clientes c ON v.cliente_id = c.cliente_id
  LEFT JOIN dim_estado_venta e ON upper(v.estado_venta) = e.estado_venta
  LEFT JOIN dim_metodo_pago m ON upper(v.metodo_pago) = m.metodo_pago),
eventos AS (
  SELECT DISTINCT * FROM eventos_web
  WHERE tipo_dispositivo IS NOT NULL AND navegador IS NOT NULL AND tipo_evento IS NOT NULL),
fact_comportamiento_web AS (
  SELECT CAST(year(e.fecha_hora_evento) * 10000 + month(e.fecha_hora_evento) * 100 + day(e.fecha_hora_evento)
              AS INTEGER) AS tiempo_key,
         e.cliente_id, e.producto_id, d.dispositivo_id, n.navegador_id, t.tipo_evento_id, e.evento_id,
         e.numero_evento_en_sesion AS numero_evento_sesion, e.venta_id, e.tiempo_pagina_segundos,
         1 AS eventos_sesion, CAST(e.cliente_reconocido AS INTEGER) AS cliente_reconocido,
         CAST(e.genero_venta AS INTEGER) AS genero_venta
  FROM eventos e
  JOIN dim_dispositivo d ON upper(e.tipo_dispositivo) = d.tipo_dispositivo
       AND upper(e.dispositivo) IS NOT DISTINCT FROM d.dispositivo
       AND upper(e.sistema_operativo) IS NOT DISTINCT FROM d.sistema_operativo
  JOIN dim_navegador n ON upper(e.navegador) = n.navegador
  JOIN dim_tipo_evento t ON upper(e.tipo_evento) = t.tipo_evento),
busquedas AS (
  SELECT DISTINCT * FROM busquedas_web WHERE tipo_dispositivo IS NOT NULL AND navegador IS NOT NULL),
fact_busquedas AS (
  SELECT CAST(year(b.fecha_hora_busqueda) * 10000 + month(b.fecha_hora_busqueda) * 100 + day(b.fecha_hora_busqueda)
              AS INTEGER) AS tiempo_key,
         b.cliente_id, b.producto_visualizado_id AS producto_id, d.dispositivo_id, n.navegador_id, b.busqueda_id,
         b.venta_id, b.cantidad_resultados, 1 AS total_busquedas,
         CAST(b.cliente_reconocido AS INTEGER) AS cliente_reconocido, CAST(b.genero_venta AS INTEGER) AS genero_venta
  FROM busquedas b
  JOIN dim_dispositivo d ON upper(b.tipo_dispositivo) = d.tipo_dispositivo
       AND upper(b.dispositivo) IS NOT DISTINCT FROM d.dispositivo
       AND upper(b.sistema_operativo) IS NOT DISTINCT FROM d.sistema_operativo
  JOIN dim_navegador n ON upper(b.navegador) = n.navegador)
"""


def star_sql(select: str) -> str:
    """A full reference query: the star CTEs followed by ``select`` (which may add CTEs
    with a leading comma)."""
    body = select.strip()
    if body.startswith(","):
        return "WITH " + STAR_SQL_CTES.strip() + body
    return "WITH " + STAR_SQL_CTES.strip() + "\n" + body


BUILD_TABLE_SQL = {name: star_sql(f"SELECT * FROM {name}") for name in STAR_TABLES}


def pct_sql(a: str, b: str) -> str:
    """Reference-SQL percentage: 100*a/b rounded half up to two places, null when b is 0."""
    return (f"CAST(round(CAST(100 * CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) AS DECIMAL(28,8)), 2)"
            " AS DOUBLE)")


# Surrogate keys of the lookup dimensions and the facts' references to them:
# fact key column -> (dimension, its natural-key columns).
SURROGATE_KEYS = {
    "dim_dispositivo": "dispositivo_id", "dim_navegador": "navegador_id", "dim_tipo_evento": "tipo_evento_id",
    "dim_estado_venta": "estado_venta_id", "dim_metodo_pago": "metodo_pago_id",
}
NATURAL_KEYS = {
    "dim_dispositivo": ["tipo_dispositivo", "dispositivo", "sistema_operativo"], "dim_navegador": ["navegador"],
    "dim_tipo_evento": ["tipo_evento"], "dim_estado_venta": ["estado_venta"], "dim_metodo_pago": ["metodo_pago"],
}
FACT_REFERENCES = {
    "fact_ventas": {"estado_venta_id": ("dim_estado_venta", ["estado_venta"]),
                    "metodo_pago_id": ("dim_metodo_pago", ["metodo_pago"])},
    "fact_comportamiento_web": {
        "dispositivo_id": ("dim_dispositivo", ["tipo_dispositivo", "dispositivo", "sistema_operativo"]),
        "navegador_id": ("dim_navegador", ["navegador"]),
        "tipo_evento_id": ("dim_tipo_evento", ["tipo_evento"])},
    "fact_busquedas": {
        "dispositivo_id": ("dim_dispositivo", ["tipo_dispositivo", "dispositivo", "sistema_operativo"]),
        "navegador_id": ("dim_navegador", ["navegador"])},
}


def natural_view(star: Star, table: str) -> DataFrame:
    """A star table with surrogate keys replaced by the members' natural keys."""
    df = star.table(table)
    if table in SURROGATE_KEYS:
        return df.drop(SURROGATE_KEYS[table])
    for key, (dim, natural) in FACT_REFERENCES.get(table, {}).items():
        d = star.table(dim).select(F.col(key).alias("_k"), *[F.col(c).alias(f"{key}__{c}") for c in natural])
        df = df.join(d, df[key] == d["_k"], "left").drop("_k", key)
    return df


def natural_view_sql(table: str) -> str:
    """Reference SQL of ``natural_view`` (same column order)."""
    if table in SURROGATE_KEYS:
        return star_sql(f"SELECT * EXCLUDE ({SURROGATE_KEYS[table]}) FROM {table}")
    refs = FACT_REFERENCES.get(table, {})
    if not refs:
        return BUILD_TABLE_SQL[table]
    joins, cols = [], []
    for i, (key, (dim, natural)) in enumerate(refs.items()):
        joins.append(f"LEFT JOIN {dim} d{i} ON f.{key} = d{i}.{key}")
        cols += [f"d{i}.{c} AS {key}__{c}" for c in natural]
    excluded = ", ".join(refs)
    return star_sql(f"SELECT f.* EXCLUDE ({excluded}), {', '.join(cols)} FROM {table} f {' '.join(joins)}")
