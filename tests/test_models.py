"""Learned models, checked on outcomes they were not trained on."""

import os
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.plans import models
from shoplens.sources.tables import SCHEMAS, Shop


def _shop(spark, data_dir):
    return Shop.read(spark, os.path.join(data_dir, "sf0.01"))


def test_sentiment_accuracy_on_held_out_reviews(spark, data_dir):
    shop = _shop(spark, data_dir)
    model, held = models.train_sentiment(shop)
    scored = models.score_sentiment(model, held).join(held.select("review_id", "label"), "review_id")
    acc = scored.select(F.avg((F.col("predicted_positive") == (F.col("label") == 1.0)).cast("double"))).first()[0]
    assert acc >= 0.85


def test_sentiment_ignores_case(spark, data_dir):
    shop = _shop(spark, data_dir)
    model, _ = models.train_sentiment(shop)
    texts = models.review_texts(shop).limit(200)
    upper = texts.withColumn("review_text", F.upper("review_text"))
    a = {r.review_id: r.predicted_positive for r in models.score_sentiment(model, texts).collect()}
    b = {r.review_id: r.predicted_positive for r in models.score_sentiment(model, upper).collect()}
    assert a == b


def test_churn_model_beats_chance_on_its_own_period(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    shop = _shop(spark, data_dir)
    data = models.churn_training_set(shop)
    train, test = data.randomSplit([0.7, 0.3], seed=1)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(models.churn_pipeline().fit(train).transform(test))
    assert auc > 0.6


def test_kmeans_assigns_nearest_centre(spark, data_dir):
    out = models.customer_kmeans_segments(_shop(spark, data_dir)).collect()
    import numpy as np

    pts = np.array([r.scaled_features for r in out])
    labels = np.array([r.cluster for r in out])
    centres = np.array([pts[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.95


def test_recommendations_rank_each_customer(spark, data_dir):
    recs = models.product_recommendations(_shop(spark, data_dir))
    per = recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("d"),
                                          F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per.filter((F.col("n") != F.col("d")) | (F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0


def test_demand_forecast_covers_every_sold_product(spark, data_dir):
    shop = _shop(spark, data_dir)
    f = models.monthly_demand_forecast(shop)
    sold = models.monthly_units(shop).select("product_id").distinct().count()
    assert f.count() == sold
    assert f.filter(F.col("forecast_units") < 0).count() == 0
    assert f.select("forecast_month").distinct().count() == 1


def _shop_with_faulty_products(spark, turned=None):
    """A made-up shop in which orders of products 0 to 4 come back far more often; ``turned`` flips one outcome."""
    pick, orders, items = random.Random(4), [], []
    for k in range(4000):
        day, products = date(2023, 1, 1) + timedelta(days=k // 8), [pick.randrange(40) for _ in range(pick.randint(1, 3))]
        back = pick.random() < (0.6 if min(products) < 5 else 0.05)
        status = "In Transit" if k > 3950 else "Returned" if back != (k == turned) else "Delivered"
        orders.append((k, pick.randrange(900), day, status, Decimal("20.00"), Decimal("2.00"), datetime(2024, 9, 1)))
        items += [(k, p, 1, Decimal("9.00"), Decimal("9.00")) for p in products]
    products = [(p, f"s{p}", f"p{p}", "Serum", None, Decimal("3.00"), Decimal("10.00"), date(2022, 1, 1)) for p in range(40)]
    frames = {"shop_orders": orders, "order_items": items, "products": products, "product_returns": []}
    return Shop.from_frames(spark, **{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in frames.items()})
