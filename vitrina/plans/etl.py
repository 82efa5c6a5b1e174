"""Full reload of the star schema: prerequisite check, build and write of the eleven
dimensions and three facts, post-load reconciliation and an audit trail.

Each target is written whole with ``mode("overwrite")`` into its own folder of the
warehouse, so nothing of an earlier run survives and a rerun on unchanged sources
gives identical tables (surrogate keys are numbered in natural-key order). Row counts
are collected with ``DataFrame.observe`` while the table is written, so counting costs
no second pass. The audit log is an append-only Parquet table with one finished row
per step.

Command line::

    python -m vitrina.plans.etl --sources DIR --warehouse DIR [--audit DIR]
"""

from __future__ import annotations

import argparse
import datetime as dt
import getpass
import time
import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vitrina.plans.common import combine_rows
from vitrina.functions import utc_date
from vitrina.operators.keys import key_collisions, move_clashes
from vitrina.plans.star import (
    DIMENSIONS, FACTS, MONTH, NATURAL_KEYS, STAR_TABLES, SURROGATE_KEYS, Star, read_written, sales_lines,
)
from vitrina.sources import SOURCE_TABLES, Sources

AUDIT_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("proceso", StringType()),
    StructField("tabla_destino", StringType()),
    StructField("fecha_inicio", TimestampType()),
    StructField("fecha_fin", TimestampType()),
    StructField("duracion_segundos", DoubleType()),
    StructField("registros_extraidos", LongType()),
    StructField("registros_insertados", LongType()),
    StructField("registros_actualizados", LongType()),
    StructField("registros_error", LongType()),
    StructField("estado", StringType()),
    StructField("mensaje", StringType()),
    StructField("usuario", StringType()),
])

FULL_RUN = "ETL_COMPLETO"

# Tables that a warehouse keeps by month.
MONTHLY = ("dim_sesion", *FACTS)

# Folder, in a warehouse, of the keys of members that had to make room for others.
KEY_MAP = "_claves"


class PrerequisiteError(RuntimeError):
    """The reload stopped before writing because a prerequisite check failed."""


def validate_pre(sources: Sources) -> DataFrame:
    """One row per source table: present, row count (copies counted), ok.

    A table is ok when it can be read; the calendar must also have rows. All counts
    run as one job (a union of one-row aggregates).
    """
    spark = sources.spark
    parts = []
    for name in SOURCE_TABLES:
        if sources.exists(name):
            parts.append(sources.table(name).agg(F.count(F.lit(1)).alias("filas")).select(
                F.lit(name).alias("tabla"), F.lit(True).alias("presente"), "filas"))
        else:
            parts.append(spark.createDataFrame([(name, False, 0)], "tabla string, presente boolean, filas bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ok = F.col("presente") & (F.when(F.col("tabla") == "tiempo", F.col("filas") > 0).otherwise(F.lit(True)))
    return out.select("tabla", "presente", F.col("filas").cast("bigint").alias("filas"), ok.alias("ok"))


def validate_post(sources: Sources, fact_ventas: DataFrame) -> DataFrame:
    """Reconcile the written sales fact with the source lines (counts and amounts)."""
    src = sales_lines(sources.detalles_venta, sources.ventas, sources.clientes).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("monto_total"), F.lit(0)).alias("s"))
    dst = fact_ventas.agg(
        F.count(F.lit(1)).alias("dn"), F.coalesce(F.sum("monto_total"), F.lit(0)).alias("ds"),
        F.coalesce(F.sum(F.when(F.col("venta_cancelada") == 0, F.col("monto_total"))), F.lit(0)).alias("dv"))
    both = combine_rows(src, dst)
    rows = F.array(
        F.struct(F.lit("filas_fact_ventas").alias("chequeo"), F.col("n").cast("double").alias("origen"),
                 F.col("dn").cast("double").alias("destino")),
        F.struct(F.lit("monto_total_todas").alias("chequeo"), F.col("s").cast("double").alias("origen"),
                 F.col("ds").cast("double").alias("destino")),
        F.struct(F.lit("monto_origen_vs_validas").alias("chequeo"), F.col("s").cast("double").alias("origen"),
                 F.col("dv").cast("double").alias("destino")),
    )
    out = both.select(F.explode(rows).alias("r")).select("r.*")
    diff = F.col("destino") - F.col("origen")
    return out.select("chequeo", "origen", "destino", diff.alias("diferencia"), (F.abs(diff) < 0.01).alias("ok"))


class AuditLog:
    """Append-only audit table: one finished row per step of a run."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex
        try:
            self.user = getpass.getuser()
        except Exception:
            self.user = "desconocido"

    def write(self, proceso: str, tabla: str | None, started: dt.datetime, extracted: int = 0, inserted: int = 0,
              errors: int = 0, estado: str = "EXITOSO", mensaje: str | None = None, updated: int = 0) -> None:
        ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (self.run_id, proceso, tabla, started, ended, (ended - started).total_seconds(), int(extracted),
               int(inserted), int(updated), int(errors), estado, mensaje, self.user)
        self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.folder)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _step_source(name: str) -> str:
    return {
        "dim_tiempo": "tiempo", "dim_geografia": "distritos", "dim_producto": "productos",
        "dim_cliente": "clientes", "dim_almacen": "almacenes", "dim_dispositivo": "eventos_web",
        "dim_navegador": "eventos_web", "dim_tipo_evento": "eventos_web", "dim_estado_venta": "ventas",
        "dim_metodo_pago": "ventas", "dim_sesion": "eventos_web", "fact_ventas": "detalles_venta",
        "fact_comportamiento_web": "eventos_web", "fact_busquedas": "busquedas_web",
    }[name]


def _error_measure(name: str) -> F.Column | None:
    """Rows a step could not key, counted while the table is written."""
    if name == "fact_ventas":
        return F.count(F.when((F.col("estado_venta_id") == 0) | (F.col("metodo_pago_id") == 0), 1))
    return None


def _dropped(sources: Sources, name: str) -> DataFrame | None:
    """Source rows (ids) a web fact drops because their keys are missing."""
    if name == "fact_comportamiento_web":
        bad = sources.eventos_web.where(F.col("tipo_dispositivo").isNull() | F.col("navegador").isNull()
                                        | F.col("tipo_evento").isNull())
        return bad.agg(F.countDistinct("evento_id").alias("n"))
    if name == "fact_busquedas":
        bad = sources.busquedas_web.where(F.col("tipo_dispositivo").isNull() | F.col("navegador").isNull())
        return bad.agg(F.countDistinct("busqueda_id").alias("n"))
    return None


def month_of(name: str) -> F.Column:
    """The month (yyyymm) in which a row of a monthly table lies."""
    day = utc_date("fecha_hora_evento")
    return F.year(day) * 100 + F.month(day) if name == "dim_sesion" else F.expr("int(tiempo_key div 100)")


def write_table(df: DataFrame, path: str, name: str, by_month: bool = False, replace: str = "static") -> tuple[int, int]:
    """Write one target; return (rows written, rows flagged) from observed metrics.

    ``by_month`` splits it into months, whose rows are first gathered into files of even size. With
    ``replace="dynamic"`` only the months that ``df`` has are replaced.
    """
    metrics = [F.count(F.lit(1)).alias("rows")]
    err = _error_measure(name)
    if err is not None:
        metrics.append(err.alias("errors"))
    obs = Observation(f"load_{name}")
    observed = df.observe(obs, *metrics)
    if by_month:
        observed = observed.withColumn(MONTH, month_of(name)).hint("rebalance", MONTH)
    if name in FACTS:
        observed = observed.sortWithinPartitions(*[MONTH] * by_month, "tiempo_key")
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", replace)
    (writer.partitionBy(MONTH) if by_month else writer).parquet(path)
    got = obs.get
    return int(got.get("rows", 0)), int(got.get("errors", 0) or 0)


def write_key_map(spark: SparkSession, warehouse: str, moved: dict[str, dict[int, int]]) -> None:
    rows = [(name, member, key) for name, keys in moved.items() for member, key in keys.items()]
    spark.createDataFrame(rows, "dimension string, miembro bigint, clave int").coalesce(1).write.mode("overwrite").parquet(f"{warehouse}/{KEY_MAP}")


def read_key_map(spark: SparkSession, warehouse: str) -> dict[str, dict[int, int]]:
    """By dimension, the keys of members that had to make room for others (a handful)."""
    moved: dict[str, dict[int, int]] = {}
    for name, member, key in spark.read.parquet(f"{warehouse}/{KEY_MAP}").toLocalIterator():
        moved.setdefault(name, {})[member] = key
    return moved


def full_reload(spark: SparkSession, source: str | Sources, warehouse: str, audit_folder: str | None = None,
                parallel: int = 4) -> DataFrame:
    """Run the whole reload of an extract folder or other sources; return (tabla, filas) of the written targets."""
    warehouse = warehouse.rstrip("/")
    audit = AuditLog(spark, audit_folder or f"{warehouse}/_etl_logs")
    sources = source if isinstance(source, Sources) else Sources(spark, source)
    run_start = _now()
    started = _now()
    checks = validate_pre(sources).collect()
    failed = [r["tabla"] for r in checks if not r["ok"]]
    empty = [r["tabla"] for r in checks if r["presente"] and r["filas"] == 0]
    if failed:
        msg = f"prerequisites failed: {', '.join(failed)}"
        audit.write("VALIDACION_PREVIA", None, started, estado="ERROR", errors=len(failed), mensaje=msg)
        audit.write(FULL_RUN, None, run_start, estado="ERROR", mensaje=msg)
        raise PrerequisiteError(msg)
    note = f"empty tables: {', '.join(empty)}" if empty else None
    audit.write("VALIDACION_PREVIA", None, started, extracted=sum(r["filas"] for r in checks), mensaje=note)
    source_rows = {r["tabla"]: r["filas"] for r in checks}

    moved: dict[str, dict[int, int]] = {}

    def load(name: str) -> tuple[int, int]:
        started_at[name] = _now()
        rows, flagged = write_table(Star(spark, sources, moved_keys=moved).table(name), f"{warehouse}/{name}", name, name in MONTHLY)
        if name in SURROGATE_KEYS:
            members = spark.read.parquet(f"{warehouse}/{name}")
            if key_collisions(members, SURROGATE_KEYS[name]).first()[0]:
                moved[name] = move_clashes(members, NATURAL_KEYS[name], {})
                write_table(Star(spark, sources, moved_keys=moved).table(name), f"{warehouse}/{name}", name)
        dropped = _dropped(sources, name)
        if dropped is not None:
            flagged = int(dropped.first()["n"])
        return rows, flagged

    # Facts compute their own keys, so that only members with moved keys must be known before. The
    # targets are independent otherwise, and a few are built at once; audit rows are written here,
    # one per finished step.
    total_in, failure = 0, None
    started_at = {name: _now() for name in STAR_TABLES}
    keyed = tuple(SURROGATE_KEYS)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for names in (keyed, [x for x in STAR_TABLES if x not in keyed]):
            futures = {pool.submit(load, name): name for name in names}
            for future in as_completed(futures):
                name = futures[future]
                step = "CARGA_DIMENSION" if name in DIMENSIONS else "CARGA_HECHOS"
                try:
                    rows, flagged = future.result()
                except Exception as exc:
                    failure = failure or (name, exc)
                    audit.write(step, name, started_at[name], estado="ERROR", mensaje=str(exc))
                    continue
                total_in += rows
                audit.write(step, name, started_at[name], extracted=source_rows.get(_step_source(name), 0),
                            inserted=rows, errors=flagged)
    write_key_map(spark, warehouse, moved)
    if failure is not None:
        name, exc = failure
        audit.write(FULL_RUN, None, run_start, estado="ERROR", mensaje=f"{name}: {exc}")
        raise RuntimeError(f"loading {name} failed") from exc

    started = _now()
    written = Star.from_warehouse(spark, warehouse)
    post = validate_post(sources, written.fact_ventas).collect()
    bad = [r["chequeo"] for r in post[:2] if not r["ok"]]
    audit.write("VALIDACION_POSTERIOR", "fact_ventas", started, errors=len(bad),
                estado="ERROR" if bad else "EXITOSO",
                mensaje="; ".join(f"{r['chequeo']}: {r['origen']} vs {r['destino']}" for r in post))
    audit.write(FULL_RUN, None, run_start, extracted=sum(source_rows.values()), inserted=total_in,
                estado="ERROR" if bad else "EXITOSO")
    if bad:
        raise RuntimeError(f"the loaded sales fact differs from the sources in {', '.join(bad)}")
    return written_counts(spark, warehouse)


def written_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """(tabla, filas) of the star tables in a warehouse folder, in load order."""
    warehouse = warehouse.rstrip("/")
    parts = [read_written(spark, warehouse, n).agg(F.count(F.lit(1)).alias("filas")).select(
        F.lit(n).alias("tabla"), "filas") for n in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_summary(audit: DataFrame, last_n: int = 10) -> DataFrame:
    """Steps of the latest full run with its totals, plus the last N log rows.

    Rows tagged ``vista``: 'resumen' (one row aggregating the steps of the latest run:
    steps, extracted, inserted, errors, seconds, first start, last end), 'paso' (each
    step of that run) and 'ultimos' (the last N rows of the log, newest first).
    """
    latest = audit.where(F.col("proceso") == FULL_RUN).agg(F.max_by("run_id", "fecha_inicio")).scalar()
    run = audit.where(F.col("run_id") == latest)
    steps = run.where(F.col("proceso") != FULL_RUN)
    summary = steps.agg(
        F.count(F.lit(1)).alias("pasos"), F.sum("registros_extraidos").alias("registros_extraidos"),
        F.sum("registros_insertados").alias("registros_insertados"), F.sum("registros_error").alias("registros_error"),
        F.sum("duracion_segundos").alias("duracion_segundos"), F.min("fecha_inicio").alias("fecha_inicio"),
        F.max("fecha_fin").alias("fecha_fin"), F.count(F.when(F.col("estado") == "ERROR", 1)).alias("pasos_error"))
    cols = ["proceso", "tabla_destino", "fecha_inicio", "fecha_fin", "duracion_segundos", "registros_extraidos",
            "registros_insertados", "registros_error", "estado", "mensaje"]
    head = summary.select(F.lit("resumen").alias("vista"), F.lit(FULL_RUN).alias("proceso"),
                          F.lit(None).cast("string").alias("tabla_destino"), "fecha_inicio", "fecha_fin",
                          "duracion_segundos", "registros_extraidos", "registros_insertados", "registros_error",
                          F.when(F.col("pasos_error") > 0, "ERROR").otherwise("EXITOSO").alias("estado"),
                          F.format_string("%d pasos", "pasos").alias("mensaje"))
    per_step = steps.select(F.lit("paso").alias("vista"), *cols)
    newest = audit.orderBy(F.col("fecha_inicio").desc(), F.col("fecha_fin").desc()).limit(last_n).select(
        F.lit("ultimos").alias("vista"), *cols)
    return head.unionByName(per_step).unionByName(newest)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Full reload of the retail star schema")
    parser.add_argument("--sources", required=True, help="folder with the twelve source tables")
    parser.add_argument("--warehouse", required=True, help="folder receiving the star tables")
    parser.add_argument("--audit", help="audit log folder (default: <warehouse>/_etl_logs)")
    args = parser.parse_args(argv)
    from vitrina.session import configure
    spark = configure(SparkSession.builder.appName("vitrina-etl").getOrCreate())
    t0 = time.time()
    counts = full_reload(spark, args.sources, args.warehouse, args.audit)
    for row in counts.collect():
        print(f"{row['tabla']}\t{row['filas']}")
    print(f"reload finished in {time.time() - t0:.1f}s")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())


# Jobs over an extract folder.

def _run_folder(spark: SparkSession) -> str:
    from vitrina.session import shared_dir
    return f"{shared_dir(spark)}/vitrina-etl-{uuid.uuid4().hex}"


def build_table_job(name: str):
    """A job returning one star table built from an extract folder (lazy)."""
    if name not in STAR_TABLES:
        raise ValueError(f"unknown star table {name!r}")

    def job(spark: SparkSession, folder: str) -> DataFrame:
        run = _run_folder(spark)
        sources = Sources(spark, folder)
        audit = AuditLog(spark, f"{run}/etl_logs")
        started = _now()
        rows, flagged = write_table(Star(spark, sources=sources).table(name), f"{run}/warehouse/{name}", name)
        dropped = _dropped(sources, name)
        if dropped is not None:
            flagged = int(dropped.first()["n"])
        audit.write("CARGA_DIMENSION" if name in DIMENSIONS else "CARGA_HECHOS", name, started, inserted=rows,
                    errors=flagged)
        return spark.read.parquet(f"{run}/warehouse/{name}")

    job.__name__ = f"build_{name}_job"
    job.__doc__ = (f"Build {name} from the source tables of an extract folder, write it (with an audit row) "
                   "into a fresh folder under the shared work folder and return the written table.")
    return job


build_dim_tiempo_job = build_table_job("dim_tiempo")
build_dim_geografia_job = build_table_job("dim_geografia")
build_dim_producto_job = build_table_job("dim_producto")
build_dim_cliente_job = build_table_job("dim_cliente")
build_dim_almacen_job = build_table_job("dim_almacen")
build_dim_dispositivo_job = build_table_job("dim_dispositivo")
build_dim_navegador_job = build_table_job("dim_navegador")
build_dim_tipo_evento_job = build_table_job("dim_tipo_evento")
build_dim_estado_venta_job = build_table_job("dim_estado_venta")
build_dim_metodo_pago_job = build_table_job("dim_metodo_pago")
build_dim_sesion_job = build_table_job("dim_sesion")
build_fact_ventas_job = build_table_job("fact_ventas")
build_fact_comportamiento_web_job = build_table_job("fact_comportamiento_web")
build_fact_busquedas_job = build_table_job("fact_busquedas")


def table_counts_job(spark, folder):
    """Row counts of the fourteen star tables as the load would write them (lazy builds)."""
    star = Star.from_sources(spark, folder)
    parts = [star.table(n).agg(F.count(F.lit(1)).alias("filas")).select(F.lit(n).alias("tabla"), "filas")
             for n in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def etl_validate_pre_job(spark, folder):
    return validate_pre(Sources(spark, folder))


def etl_validate_post_job(spark, folder):
    sources = Sources(spark, folder)
    return validate_post(sources, Star(spark, sources=sources).fact_ventas)


def etl_full_reload_job(spark, folder):
    """Reload into a fresh folder under the shared work folder; (tabla, filas)."""
    return full_reload(spark, folder, f"{_run_folder(spark)}/warehouse")


def etl_run_summary_job(spark, folder, last_n=10):
    """Reload into a fresh folder, then summarise its audit log."""
    run = _run_folder(spark)
    full_reload(spark, folder, f"{run}/warehouse", f"{run}/etl_logs")
    return run_summary(AuditLog(spark, f"{run}/etl_logs").read(), last_n)


def _validate_post_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql("""
, src AS (SELECT count(*) AS n, CAST(COALESCE(sum(l.monto_total), 0) AS DOUBLE) AS s
          FROM lineas l JOIN ventas v ON l.venta_id = v.venta_id JOIN clientes c ON v.cliente_id = c.cliente_id),
dst AS (SELECT CAST(count(*) AS DOUBLE) AS n, CAST(COALESCE(sum(monto_total), 0) AS DOUBLE) AS s,
               CAST(COALESCE(sum(monto_total) FILTER (WHERE venta_cancelada = 0), 0) AS DOUBLE) AS sv FROM fact_ventas)
SELECT 'filas_fact_ventas', CAST(src.n AS DOUBLE), dst.n, dst.n - src.n, abs(dst.n - src.n) < 0.01 FROM src, dst
UNION ALL SELECT 'monto_total_todas', src.s, dst.s, dst.s - src.s, abs(dst.s - src.s) < 0.01 FROM src, dst
UNION ALL SELECT 'monto_origen_vs_validas', src.s, dst.sv, dst.sv - src.s, abs(dst.sv - src.s) < 0.01 FROM src, dst""")


VALIDATE_POST_SQL = _validate_post_sql()

VALIDATE_PRE_SQL = " UNION ALL ".join(
    f"SELECT '{t}', TRUE, count(*), {'count(*) > 0' if t == 'tiempo' else 'TRUE'} FROM {t}" for t in SOURCE_TABLES)
