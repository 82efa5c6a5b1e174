"""Incremental load: the star equals a fresh build, untouched months keep their files, and keys stay."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from vitrina.operators import keys
from vitrina.sources import Sources


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def data_files(folder):
    return {os.path.join(root, x) for root, _, files in os.walk(folder) for x in files if x.endswith(".parquet")}


def test_a_hundred_thousand_devices_have_keys_of_their_own(spark):
    devices = spark.range(100_000).select(F.format_string("device %d", "id").alias("dispositivo"))
    plain = devices.select(keys.stable_key("dispositivo").alias("key"))
    moved = keys.move_clashes(devices, ["dispositivo"], {})
    assert 0 < 100_000 - plain.distinct().count() <= len(moved) < 50
    assert devices.select(keys.stable_key("dispositivo", moved=moved)).distinct().count() == 100_000
