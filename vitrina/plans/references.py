"""References of the source tables that point at nothing, and the rows that hold them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import utc_date
from vitrina.session import bound_tasks, shared_dir
from vitrina.sources import Sources

# Key of each referenced table.
MEMBER_KEYS = {
    "provincias": "provincia_id", "cantones": "canton_id", "distritos": "distrito_id", "categorias": "categoria_id", "almacenes": "almacen_id",
    "clientes": "cliente_id", "ventas": "venta_id", "productos": "producto_id", "tiempo": "FECHA_CAL",
}

# For each table its own key, and the table that each referring column points at.
REFERENCES = {
    "cantones": ("canton_id", {"provincia_id": "provincias"}),
    "distritos": ("distrito_id", {"provincia_id": "provincias", "canton_id": "cantones"}),
    "almacenes": ("almacen_id", {"provincia_id": "provincias", "canton_id": "cantones", "distrito_id": "distritos"}),
    "clientes": ("cliente_id", {"provincia_id": "provincias", "canton_id": "cantones", "distrito_id": "distritos"}),
    "productos": ("producto_id", {"categoria_id": "categorias"}),
    "ventas": ("venta_id", {"almacen_id": "almacenes", "cliente_id": "clientes", "fecha_venta": "tiempo"}),
    "detalles_venta": ("detalle_venta_id", {"venta_id": "ventas", "producto_id": "productos"}),
    "eventos_web": ("evento_id", {"cliente_id": "clientes", "venta_id": "ventas", "producto_id": "productos", "fecha_hora_evento": "tiempo"}),
    "busquedas_web": ("busqueda_id", {"cliente_id": "clientes", "venta_id": "ventas", "producto_visualizado_id": "productos", "fecha_hora_busqueda": "tiempo"}),
}


def references(sources: Sources, table: str) -> DataFrame:
    """(tabla, id, columna, destino, valor) for each reference that a row of ``table`` holds; repeated rows count once.

    Copies are told by the row's id and a hash of all its columns, so that long texts aren't shuffled.
    """
    key, columns = REFERENCES[table]
    rows = sources.table(table)
    content = F.xxhash64(*rows.columns, *(F.col(x).isNull() for x in rows.columns))
    value = lambda name, target: utc_date(name) if target == "tiempo" else F.col(name)
    # Ids and dates are grouped as they are, in a hash table; an array of texts would have to be sorted.
    once = rows.select(F.col(key).alias("id"), content.alias("contenido"), *(value(x, to).alias(x) for x, to in columns.items())).distinct()
    held = F.array(*(F.struct(F.lit(x).alias("columna"), F.lit(to).alias("destino"), F.col(x).cast("string").alias("valor")) for x, to in columns.items()))
    return once.select(F.lit(table).alias("tabla"), "id", F.inline(held))


def orphan_references(sources: Sources, quarantine: str) -> DataFrame:
    """Rows, nulls and orphans of each reference; writes every orphan (tabla, id, columna, destino, valor) to ``quarantine``.

    A value that very many rows hold is counted before it meets the table it points at.
    """
    spark = sources.spark
    bound_tasks(spark, sources.growing_bytes)
    held = [references(sources, table) for table in REFERENCES]
    for df in held[1:]:
        held[0] = held[0].unionAll(df)
    values = held[0].groupBy("tabla", "columna", "destino", "valor").agg(F.count("*").alias("n"))
    members = [sources.table(table).select(F.lit(table).alias("destino"), F.col(key).cast("string").alias("valor")) for table, key in MEMBER_KEYS.items()]
    for df in members[1:]:
        members[0] = members[0].unionAll(df)
    known = members[0].distinct().withColumn("existe", F.lit(True))
    checked = values.join(known, ["destino", "valor"], "left").withColumn("huerfana", F.col("valor").isNotNull() & F.col("existe").isNull())
    folder = f"{shared_dir(spark)}/vitrina-references-{uuid.uuid4().hex}"
    keys = ["tabla", "columna", "destino"]
    checked.withColumn("ausente", F.when(F.col("huerfana"), F.col("valor"))).groupBy(*keys, "ausente").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("n"))), F.lit(0)).alias("nulas")).write.parquet(folder)
    found = spark.read.parquet(folder)
    orphans = found.where("ausente IS NOT NULL").select(*keys, F.col("ausente").alias("valor"))
    held[0].join(orphans, [*keys, "valor"], "left_semi").select("tabla", "id", "columna", "destino", "valor").write.parquet(quarantine)
    every = spark.createDataFrame([(table, x, to) for table, (_, columns) in REFERENCES.items() for x, to in columns.items()],
                                  "tabla string, columna string, destino string")
    missing = F.col("ausente").isNotNull()
    counts = found.groupBy(*keys).agg(F.sum("n").alias("filas"), F.sum("nulas").alias("nulas"), F.sum(F.when(missing, F.col("n"))).alias("huerfanas"),
                                      F.count("ausente").alias("valores_huerfanos"))
    return every.join(counts, keys, "left").fillna(0)


def referencias_huerfanas_job(spark, folder):
    return orphan_references(Sources(spark, folder), f"{shared_dir(spark)}/vitrina-quarantine-{uuid.uuid4().hex}")


def _orphans_sql() -> str:
    parts = []
    for table, (_, columns) in REFERENCES.items():
        for column, target in columns.items():
            value = f"CAST({column} AS DATE)" if target == "tiempo" else column
            orphan = f"x IS NOT NULL AND x NOT IN (SELECT {MEMBER_KEYS[target]} FROM {target} WHERE {MEMBER_KEYS[target]} IS NOT NULL)"
            parts.append(f"""SELECT '{table}', '{column}', '{target}', count(*), count(*) FILTER (WHERE x IS NULL),
       count(*) FILTER (WHERE {orphan}), count(DISTINCT x) FILTER (WHERE {orphan}) FROM (SELECT {value} AS x FROM (SELECT DISTINCT * FROM {table}))""")
    return "\nUNION ALL ".join(parts)


ORPHAN_REFERENCES_SQL = _orphans_sql()
