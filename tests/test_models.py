"""The learned models, measured on listings held out of training."""

from __future__ import annotations

from pyspark.sql import functions as F

from listing_lake.operators import models
from listing_lake.plans import runs
from listing_lake.sources import tables


def test_rooms_classifier_beats_majority_class(spark, sf_large):
    stored = tables.listing_snapshot(spark, sf_large)
    ingested = runs.ingest(spark, sf_large)
    feats = models.rooms_features(models.labelled_listings(stored, ingested))
    known = feats.where(F.col("rooms").isNotNull()).withColumn("label", F.col("rooms").cast("double"))
    train, held_out = known.randomSplit([0.8, 0.2], seed=11)
    model = models.rooms_pipeline().fit(train)
    scored = model.transform(held_out).select("label", "prediction").toPandas()
    accuracy = (scored.label == scored.prediction).mean()
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    baseline = (scored.label == majority).mean()
    assert len(scored) > 50
    assert accuracy > baseline + 0.1, (accuracy, baseline)


def test_fair_price_model_beats_median_price(spark, sf_large):
    silver = runs.silver_table(spark, sf_large)
    rows = models.usable_for_price(models.price_features(silver))
    train, held_out = rows.randomSplit([0.8, 0.2], seed=5)
    model = models.fair_price_pipeline().fit(train)
    scored = model.transform(held_out).select("log_price", "prediction").toPandas()
    median = train.select(F.percentile("log_price", 0.5)).first()[0]
    model_error = (scored.log_price - scored.prediction).abs().mean()
    baseline_error = (scored.log_price - median).abs().mean()
    assert len(scored) > 50
    # Log price correlates about 0.58 with log area in these tables, so a linear
    # model can only remove part of the spread; demand a clear 10% gain.
    assert model_error < 0.9 * baseline_error, (model_error, baseline_error)


def test_fair_prices_score_every_usable_listing(spark, sf_mid):
    scored = runs.fair_price_model(spark, sf_mid).toPandas()
    silver = runs.silver_table(spark, sf_mid).toPandas()
    usable = silver[(silver.price_eur > 0) & (silver.area_sqm > 0)]
    assert sorted(scored.listing_id) == sorted(usable.listing_id)
    assert set(scored.verdict) <= {"cheap", "fair", "dear"}


def test_one_absurd_room_count_adds_one_class(spark, sf_mid):
    stored = tables.listing_snapshot(spark, sf_mid)
    # A made-up typing error in the first known room count.
    url = stored.where("rooms LIKE '%camere'").agg(F.min("url")).first()[0]
    stored = stored.withColumn("rooms", F.when(F.col("url") == url, "900000 camere").otherwise(F.col("rooms")))
    got = models.rooms_classifier(stored, runs.ingest(spark, sf_mid).limit(0)).toPandas()
    assert len(got) > 0 and got.predicted_rooms.notna().all() and got.confidence.between(0, 1).all()
