"""Raw-table writes, merges, publishing and the full run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reglink.plans import models, publishing
from reglink.runtime import new_location
from reglink.sinks.tables import publish, write_load
from tests.conftest import canonical


def test_bad_write_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        write_load(spark.range(1), new_location(spark, "x"), "upsert")


def test_models_publish_themselves(spark, sf0001):
    for name in ("stage_entities", "stage_pages", "match_exact", "match_fuzzy", "presence_fact"):
        rows = getattr(publishing, name)(spark, sf0001)
        assert canonical(spark.table(name).collect()) == canonical(rows.collect())


def test_readers_keep_the_old_version_until_the_new_one_is_whole(spark):
    location = new_location(spark, "models")
    publish(spark.range(3), "t_swapped", location)
    fails = spark.range(5).select((F.col("id") + F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(0)).alias("id"))
    with pytest.raises(Exception, match="stop"):
        publish(fails, "t_swapped", location)
    assert spark.table("t_swapped").count() == 3
    publish(spark.range(2), "t_swapped", location)
    assert spark.table("t_swapped").count() == 2
    publish(spark.range(1).select(F.lit("x").alias("other")), "t_swapped", location)
    assert spark.table("t_swapped").collect()[0].other == "x"
