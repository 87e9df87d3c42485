"""Learned views of the listing market, trained and scored with Spark ML.

Both models train with distributed optimisers over the whole clean table and
score every listing in the same pass; nothing is collected to the driver but
the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions import text_rules as R
from listing_lake.operators.market import sector_of
from listing_lake.operators.similar import title_tokens
from listing_lake.session import cut_lineage

CHEAP_BELOW = 0.85
DEAR_ABOVE = 1.15


def price_features(silver: DataFrame) -> DataFrame:
    """Model inputs: log area, rooms, sector and location text. What is unknown is a level of its own."""
    return silver.select(
        "listing_id", "url", "price_eur", "area_sqm", "rooms", "location",
        F.log(F.col("area_sqm").cast("double")).alias("log_area"),
        F.coalesce(F.col("rooms").cast("double"), F.lit(0.0)).alias("rooms_d"),
        F.col("rooms").isNull().cast("double").alias("no_rooms"),
        F.coalesce(sector_of(F.col("location")).cast("string"), F.lit("none")).alias("sector"),
        F.coalesce(F.col("location"), F.lit("none")).alias("loc"),
        F.log(F.col("price_eur").cast("double")).alias("log_price"),
    )


def fair_price_pipeline() -> Pipeline:
    """log(price) ~ log(area) + rooms + sector.

    The exact location text is not a feature: with one level per street or
    district, most levels hold a handful of listings and the fit follows their
    noise (held-out error rose by about 7% with it).
    """
    stages = [
        StringIndexer(inputCol="sector", outputCol="sector_i", handleInvalid="keep"),
        OneHotEncoder(inputCol="sector_i", outputCol="sector_v", handleInvalid="keep"),
        VectorAssembler(inputCols=["log_area", "rooms_d", "no_rooms", "sector_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def usable_for_price(features: DataFrame) -> DataFrame:
    return features.where((F.col("price_eur") > 0) & (F.col("area_sqm") > 0))


def fair_price_model(silver: DataFrame, train_fraction: float = 1.0, seed: int = 7):
    """Fit log(price) ~ log(area) + rooms + sector on clean priced listings.

    Returns (model, usable rows). With ``train_fraction`` < 1 the model is fitted on
    a random split only, so the rest can measure it.
    """
    rows = usable_for_price(price_features(silver))
    train = rows if train_fraction >= 1.0 else rows.sample(fraction=train_fraction, seed=seed)
    return fair_price_pipeline().fit(train), rows


def score_prices(model, rows: DataFrame) -> DataFrame:
    """Each listing's fair price, its price ratio and 'cheap' / 'fair' / 'dear'."""
    scored = model.transform(rows)
    fair = F.exp(F.col("prediction"))
    ratio = F.col("price_eur").cast("double") / fair
    verdict = F.when(ratio < CHEAP_BELOW, F.lit("cheap")).when(ratio > DEAR_ABOVE, F.lit("dear")).otherwise(F.lit("fair"))
    return scored.select(
        "listing_id", "url", "price_eur", "area_sqm", "rooms", "location",
        fair.alias("fair_price_eur"), ratio.alias("price_ratio"), verdict.alias("verdict"),
    )


def fair_prices(silver: DataFrame) -> DataFrame:
    """Fit on all clean priced listings and score them."""
    model, rows = fair_price_model(silver)
    return score_prices(model, rows)


# ---------------------------------------------------------------- rooms


def rooms_features(rows: DataFrame) -> DataFrame:
    """Title tokens, log area and log price of listing rows with text columns."""
    price = R.price_eur(F.col("price")).cast("double")
    area = R.area_sqm(F.col("area")).cast("double")
    return rows.select(
        "url", "title",
        F.coalesce(title_tokens(F.col("title")), F.array().cast("array<string>")).alias("tokens"),
        F.coalesce(F.log1p(area), F.lit(0.0)).alias("log_area"),
        F.coalesce(F.log1p(price), F.lit(0.0)).alias("log_price"),
        area.isNull().cast("double").alias("no_area"),
        price.isNull().cast("double").alias("no_price"),
        R.rooms_number(F.col("rooms")).alias("rooms"),
    )


def rooms_pipeline(num_features: int = 1 << 14) -> Pipeline:
    stages = [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features, binary=True),
        VectorAssembler(inputCols=["tf", "log_area", "log_price", "no_area", "no_price"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=0.01, maxIter=60),
    ]
    return Pipeline(stages=stages)


def labelled_listings(stored: DataFrame, ingested: DataFrame) -> DataFrame:
    """One row per url with text fields: the stored row, else its latest sighting.

    Missing markers are NULL. Rows come from the stored table and from every
    ingested card, so the model learns from all listings whose rooms are known.
    """
    from listing_lake.operators import bronze

    stored_rows = bronze.stored_rows(stored)
    batch = bronze.batch_rows(ingested)
    return bronze.keep_last(stored_rows.unionByName(batch))


def rooms_classifier(stored: DataFrame, ingested: DataFrame) -> DataFrame:
    """Predicted room count for every listing lacking one, with the model's confidence.

    The classes are the room counts that occur, so one absurd count adds one class.
    """
    feats = cut_lineage(rooms_features(labelled_listings(stored, ingested)))
    known = feats.where(F.col("rooms").isNotNull())
    classes = StringIndexer(inputCol="rooms", outputCol="label").fit(known)
    model = rooms_pipeline().fit(classes.transform(known))
    unknown = feats.where(F.col("rooms").isNull())
    room_count = IndexToString(inputCol="prediction", outputCol="predicted_rooms", labels=classes.labels)
    scored = room_count.transform(model.transform(unknown))
    return scored.select(
        "url", "title",
        F.col("predicted_rooms").cast("int").alias("predicted_rooms"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
