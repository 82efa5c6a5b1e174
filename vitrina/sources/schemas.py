"""Declared schemas of the twelve source tables.

Reading with a declared schema keeps the jobs independent of whatever a writer put
in the file footers and lets a scan fail fast on a contract change.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TIEMPO = _schema(
    ("ID_FECHA", IntegerType()), ("FECHA_CAL", DateType()), ("DIA_CAL", IntegerType()),
    ("DIA_SEM_NUM", IntegerType()), ("DIA_SEM_ABRV", StringType()), ("DIA_SEM_NOMBRE", StringType()),
    ("MES_CAL", IntegerType()), ("MES_NOMBRE", StringType()), ("MES_CAL_ABRV", StringType()),
    ("MES_CAL_FECHA_INIC", DateType()), ("MES_CAL_FECHA_FIN", DateType()), ("ANIO_CAL", IntegerType()),
    ("ANIO_CAL_FECHA_INIC", DateType()), ("ANIO_CAL_FECHA_FIN", DateType()),
    ("ANIO_MES_CAL_NUM", StringType()), ("ANIO_MES_CAL_DESCR", StringType()), ("TRIMESTRE", IntegerType()),
    ("SEM_CAL_NUM", IntegerType()), ("FECHA_INIC_SEM", DateType()), ("FECHA_FIN_SEM", DateType()),
)

PROVINCIAS = _schema(("provincia_id", LongType()), ("nombre_provincia", StringType()))
CANTONES = _schema(("canton_id", LongType()), ("provincia_id", LongType()), ("nombre_canton", StringType()))
DISTRITOS = _schema(
    ("distrito_id", LongType()), ("provincia_id", LongType()), ("canton_id", LongType()),
    ("nombre_distrito", StringType()),
)
CATEGORIAS = _schema(("categoria_id", LongType()), ("nombre_categoria", StringType()))

ALMACENES = _schema(
    ("almacen_id", LongType()), ("codigo_almacen", StringType()), ("nombre_almacen", StringType()),
    ("tipo_almacen", StringType()), ("responsable_almacen", StringType()), ("provincia_id", LongType()),
    ("canton_id", LongType()), ("distrito_id", LongType()), ("direccion", StringType()),
    ("telefono", StringType()), ("correo_electronico", StringType()), ("latitud", DecimalType(10, 8)),
    ("longitud", DecimalType(11, 8)), ("activo", BooleanType()), ("fecha_apertura", DateType()),
)

PRODUCTOS = _schema(
    ("producto_id", LongType()), ("codigo_producto", StringType()), ("nombre_producto", StringType()),
    ("categoria_id", LongType()), ("descripcion", StringType()), ("marca", StringType()),
    ("precio_unitario", MONEY), ("costo_unitario", MONEY), ("activo", BooleanType()),
    ("fecha_creacion", TimestampType()), ("fecha_actualizacion", TimestampType()),
)

CLIENTES = _schema(
    ("cliente_id", LongType()), ("nombre_cliente", StringType()), ("apellido_cliente", StringType()),
    ("correo_electronico", StringType()), ("telefono", StringType()), ("numero_cedula", StringType()),
    ("provincia_id", LongType()), ("canton_id", LongType()), ("distrito_id", LongType()),
    ("direccion", StringType()), ("fecha_creacion", DateType()), ("fecha_primer_compra", TimestampType()),
    ("fecha_ultimo_compra", TimestampType()), ("activo", BooleanType()),
)

VENTAS = _schema(
    ("venta_id", LongType()), ("almacen_id", LongType()), ("cliente_id", LongType()),
    ("fecha_venta", TimestampType()), ("metodo_pago", StringType()), ("estado_venta", StringType()),
)

DETALLES_VENTA = _schema(
    ("detalle_venta_id", LongType()), ("venta_id", LongType()), ("producto_id", LongType()),
    ("cantidad", IntegerType()), ("precio_unitario", MONEY), ("costo_unitario", MONEY),
    ("descuento_porcentaje", PERCENT), ("descuento_monto", MONEY), ("subtotal", MONEY),
    ("impuesto", MONEY), ("monto_total", MONEY), ("margen", MONEY),
)

EVENTOS_WEB = _schema(
    ("evento_id", LongType()), ("codigo_sesion", StringType()), ("numero_evento_en_sesion", IntegerType()),
    ("fecha_hora_evento", TimestampType()), ("cliente_id", LongType()), ("cliente_reconocido", BooleanType()),
    ("tipo_evento", StringType()), ("producto_id", LongType()), ("tiempo_pagina_segundos", IntegerType()),
    ("tipo_dispositivo", StringType()), ("dispositivo", StringType()), ("sistema_operativo", StringType()),
    ("navegador", StringType()), ("genero_venta", BooleanType()), ("venta_id", LongType()),
)

BUSQUEDAS_WEB = _schema(
    ("busqueda_id", LongType()), ("fecha_hora_busqueda", TimestampType()), ("cliente_id", LongType()),
    ("termino_busqueda", StringType()), ("producto_visualizado_id", LongType()),
    ("tipo_dispositivo", StringType()), ("dispositivo", StringType()), ("sistema_operativo", StringType()),
    ("navegador", StringType()), ("cantidad_resultados", IntegerType()), ("cliente_reconocido", BooleanType()),
    ("genero_venta", BooleanType()), ("venta_id", LongType()),
)

# Load order of the prerequisite check: reference tables first, then the growing ones.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "tiempo": TIEMPO,
    "provincias": PROVINCIAS,
    "cantones": CANTONES,
    "distritos": DISTRITOS,
    "categorias": CATEGORIAS,
    "productos": PRODUCTOS,
    "clientes": CLIENTES,
    "almacenes": ALMACENES,
    "ventas": VENTAS,
    "detalles_venta": DETALLES_VENTA,
    "eventos_web": EVENTOS_WEB,
    "busquedas_web": BUSQUEDAS_WEB,
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
