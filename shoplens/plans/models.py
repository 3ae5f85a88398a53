"""Learned models over the shop's history, trained and applied with Spark ML.

Every model is trained on a past cut of the data and applied to the present, so its
quality can be checked on outcomes it never saw: churn and lifetime value are
trained on features as of an earlier date with the outcome that followed, demand on
earlier months, sentiment on ratings of reviews held out at random.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import ACTIVE, REALIZED, month_index, status_in
from shoplens.operators.ranking import positions
from shoplens.plans.cohorts import month_text
from shoplens.sources.tables import Shop

SEED = 42
CHURN_DAYS = 90
CLV_DAYS = 365
KMEANS_K = 4
RECOMMENDATIONS = 10

# ---------------------------------------------------------------- review sentiment


def review_texts(shop: Shop) -> DataFrame:
    """Reviews with non-empty text, with a label where the rating gives one."""
    r = shop.reviews.filter(F.col("review_text").isNotNull() & (F.trim("review_text") != ""))
    label = F.when(F.col("rating") >= 4, 1.0).when(F.col("rating") <= 2, 0.0)
    return r.select("review_id", "review_text", label.alias("label"))


def sentiment_pipeline() -> Pipeline:
    """Lower-cased word and hashed TF-IDF features, then logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="_words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 18),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.02, maxIter=50),
    ])


def train_sentiment(shop: Shop, holdout: float = 0.2):
    """(model, held-out labelled reviews) from a random split of the labelled reviews."""
    labelled = review_texts(shop).filter(F.col("label").isNotNull())
    train, held = labelled.randomSplit([1 - holdout, holdout], seed=SEED)
    return sentiment_pipeline().fit(train), held


def score_sentiment(model, texts: DataFrame) -> DataFrame:
    scored = model.transform(texts)
    p = vector_to_array("probability")[1]
    return scored.select("review_id", p.alias("positive_probability"),
                         (p >= 0.5).alias("predicted_positive"))


def review_sentiment_classifier(shop: Shop) -> DataFrame:
    """Positive probability and prediction for every review with text."""
    model, _ = train_sentiment(shop)
    return score_sentiment(model, review_texts(shop))


# ---------------------------------------------------------------- customer features


def customer_features(shop: Shop, as_of) -> DataFrame:
    """Recency, frequency, spend, tenure and mean order value from active orders up to
    ``as_of`` (a date column or literal)."""
    o = shop.orders.filter(status_in(ACTIVE) & F.col("customer_id").isNotNull() & (F.col("order_date") <= as_of))
    g = o.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("gross_amount"), F.lit(0)).cast("double").alias("monetary"),
    )
    return g.select(
        "customer_id",
        F.datediff(as_of, F.col("_last")).cast("double").alias("recency"),
        F.col("frequency").cast("double").alias("frequency"),
        "monetary",
        F.datediff(as_of, F.col("_first")).cast("double").alias("tenure"),
        (F.col("monetary") / F.col("frequency")).alias("avg_order"),
    )


FEATURES = ["recency", "frequency", "monetary", "tenure", "avg_order"]


def _anchor(shop: Shop):
    """Latest active order date of the shop, as a one-row frame."""
    return shop.orders.filter(status_in(ACTIVE)).agg(F.max("order_date").alias("_anchor"))


def _at(features_of, shop: Shop, days_back: int) -> DataFrame:
    """Features as of ``days_back`` days before the anchor (read once as a single date)."""
    a = _anchor(shop).first()["_anchor"]
    return features_of(shop, F.date_sub(F.lit(a), days_back)), a


# ---------------------------------------------------------------- churn


def churn_training_set(shop: Shop) -> DataFrame:
    """Customers as of 90 days before the anchor, labelled 1 when they placed no
    active order in the 90 days that followed."""
    feats, anchor = _at(customer_features, shop, CHURN_DAYS)
    cutoff = F.date_sub(F.lit(anchor), CHURN_DAYS)
    later = shop.orders.filter(status_in(ACTIVE) & (F.col("order_date") > cutoff)
                               & (F.col("order_date") <= F.lit(anchor))).select("customer_id").distinct()
    later = later.withColumn("_came_back", F.lit(1))
    return feats.join(later, "customer_id", "left").withColumn(
        "label", F.when(F.col("_came_back").isNull(), 1.0).otherwise(0.0)).drop("_came_back")


def churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=SEED),
    ])


def customer_churn_model(shop: Shop) -> DataFrame:
    """Probability that each active customer places no active order in the next 90 days."""
    model = churn_pipeline().fit(churn_training_set(shop))
    anchor = _anchor(shop).first()["_anchor"]
    now = customer_features(shop, F.lit(anchor))
    known = shop.customers.select("customer_id")
    scored = model.transform(now.join(known, "customer_id"))
    p = vector_to_array("probability")[1]
    return scored.select("customer_id", p.alias("churn_probability"), (p >= 0.5).alias("predicted_churn"))


# ---------------------------------------------------------------- lifetime value forecast


def clv_training_set(shop: Shop) -> DataFrame:
    """Customers as of a year before the anchor, with the active revenue of that year."""
    feats, anchor = _at(customer_features, shop, CLV_DAYS)
    cutoff = F.date_sub(F.lit(anchor), CLV_DAYS)
    later = shop.orders.filter(status_in(ACTIVE) & (F.col("order_date") > cutoff)
                               & (F.col("order_date") <= F.lit(anchor)))
    spend = later.groupBy("customer_id").agg(F.sum("gross_amount").cast("double").alias("_next"))
    return feats.join(spend, "customer_id", "left").withColumn("label", F.coalesce("_next", F.lit(0.0))).drop("_next")


def clv_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=SEED),
    ])


def clv_forecast(shop: Shop) -> DataFrame:
    """Forecast of each active customer's revenue over the next twelve months."""
    model = clv_pipeline().fit(clv_training_set(shop))
    anchor = _anchor(shop).first()["_anchor"]
    now = customer_features(shop, F.lit(anchor)).join(shop.customers.select("customer_id"), "customer_id")
    scored = model.transform(now)
    return scored.select("customer_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue_12m"),
                         F.col("monetary").alias("historical_revenue"))


# ---------------------------------------------------------------- k-means segments


def customer_kmeans_segments(shop: Shop, k: int = KMEANS_K) -> DataFrame:
    """k clusters of active customers on standardised recency, frequency and log spend."""
    anchor = _anchor(shop).first()["_anchor"]
    f = customer_features(shop, F.lit(anchor)).join(shop.customers.select("customer_id"), "customer_id")
    f = f.withColumn("log_monetary", F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["recency", "frequency", "log_monetary"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED),
    ])
    out = pipe.fit(f).transform(f)
    return out.select("customer_id", F.col("cluster").cast("int").alias("cluster"),
                      F.col("recency").cast("bigint").alias("recency_days"),
                      F.col("frequency").cast("bigint").alias("total_orders"),
                      F.col("monetary").alias("total_revenue"),
                      vector_to_array("features").alias("scaled_features"))


# ---------------------------------------------------------------- recommendations


def purchase_strength(shop: Shop) -> DataFrame:
    """Delivered lines per (customer, product): the implicit feedback for ALS."""
    o = shop.orders.filter(status_in(REALIZED) & F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    lines = shop.items.select("order_id", "product_id").join(o, "order_id")
    return lines.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("strength"))


def dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Map each distinct value of ``col`` to 0..n-1 (ALS needs integer ids)."""
    d = df.select(col).distinct()
    return positions(d, [F.col(col).asc()], "_p").select(col, (F.col("_p") - 1).cast("int").alias(out))


def fit_recommender(strength: DataFrame, rank: int = 16):
    users = dense_ids(strength, "customer_id", "_u")
    items = dense_ids(strength, "product_id", "_i")
    data = strength.join(users, "customer_id").join(items, "product_id")
    als = ALS(userCol="_u", itemCol="_i", ratingCol="strength", implicitPrefs=True, rank=rank,
              regParam=0.05, alpha=10.0, maxIter=10, seed=SEED, coldStartStrategy="drop")
    return als.fit(data), users, items


def product_recommendations(shop: Shop, n: int = RECOMMENDATIONS) -> DataFrame:
    """The ``n`` products each customer is most likely to buy, by implicit ALS."""
    model, users, items = fit_recommender(purchase_strength(shop))
    recs = model.recommendForAllUsers(n).select("_u", F.posexplode("recommendations").alias("_pos", "_r"))
    recs = recs.select("_u", (F.col("_pos") + 1).cast("int").alias("rank"),
                       F.col("_r._i").alias("_i"), F.col("_r.rating").cast("double").alias("score"))
    return recs.join(users, "_u").join(items, "_i").select("customer_id", "product_id", "rank", "score")


# ---------------------------------------------------------------- demand forecast


LAGS = (1, 2, 3, 12)


def monthly_units(shop: Shop) -> DataFrame:
    """Delivered units per product and finished month, with missing months as 0.

    The last month with deliveries is finished once orders of its last day are delivered;
    until then it is left out, since its units would read as a fall in demand.
    """
    delivered = shop.orders.filter(status_in(REALIZED))
    newest = delivered.agg(F.max("order_date").alias("day"))
    after = newest.select(month_index(F.date_add("day", 1)).alias("m")).scalar()
    o = delivered.select("order_id", month_index("order_date").alias("m")).filter(F.col("m") < after)
    units = shop.items.join(o, "order_id").join(shop.products.select("product_id"), "product_id").groupBy(
        "product_id", "m").agg(F.sum("quantity").cast("double").alias("units"))
    span = o.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    products = units.select("product_id").distinct()
    # every product gets every month of the calendar span, so missing months read as 0
    months = F.sequence(span.select("lo").scalar(), span.select("hi").scalar())
    grid = products.select("product_id", F.explode(months).alias("m"))
    return grid.join(units, ["product_id", "m"], "left").fillna(0.0, ["units"])


def demand_features(units: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("m")
    f = units
    for k in LAGS:
        f = f.withColumn(f"lag_{k}", F.lag("units", k).over(w))
    return f.withColumn("month_of_year", ((F.col("m") - 1) % 12 + 1).cast("double"))


DEMAND_FEATURES = [f"lag_{k}" for k in LAGS] + ["month_of_year"]


def demand_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="units", maxIter=30, maxDepth=4, seed=SEED),
    ])


def monthly_demand_forecast(shop: Shop) -> DataFrame:
    """Next month's delivered units per product, from lagged monthly units."""
    units = monthly_units(shop)
    hist = demand_features(units).dropna(subset=DEMAND_FEATURES)
    model = demand_pipeline().fit(hist)
    last = units.agg(F.max("m").alias("_last"))
    # the next month's lags are the last months' units, shifted by one
    w = Window.partitionBy("product_id").orderBy("m")
    shifted = units.withColumn("lag_1", F.col("units"))
    for k in LAGS[1:]:
        shifted = shifted.withColumn(f"lag_{k}", F.lag("units", k - 1).over(w))
    target = shifted.filter(F.col("m") == last.scalar()).select(
        "product_id", (F.col("m") + 1).alias("m"), *[f"lag_{k}" for k in LAGS]).withColumn(
        "month_of_year", ((F.col("m") - 1) % 12 + 1).cast("double")).fillna(0.0)
    out = model.transform(target)
    return out.select("product_id", month_text(F.col("m")).alias("forecast_month"),
                      F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_units"),
                      F.col("lag_1").alias("last_month_units"))
