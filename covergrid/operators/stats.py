"""Statistics over per-tile coverage figures: correlation, percentiles, a speed model.

Moments use Spark's numerically stable aggregates with partial aggregation;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metric_correlations(table: DataFrame, metrics: list[str], target: str = "avg_download_kbps") -> DataFrame:
    """Pearson correlation and least-squares slope of ``target`` on each metric.

    Pairs are the rows where both values are non-NULL. Both figures are NULL
    when there are fewer than two pairs or either side is constant, instead
    of failing on a division by zero.
    """
    long = table.select(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x"),
                                   F.col(target).cast("double").alias("y")).alias(m) for m in metrics])
    long = long.select(F.explode(F.array(*metrics)).alias("p")).select("p.*")
    pairs = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.groupBy("metric").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("x", "y").alias("cov"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"),
    )
    usable = (F.col("pairs") >= 2) & F.col("varied") & (F.col("vx") > 0) & (F.col("vy") > 0)
    corr = F.when(usable, F.col("cov") / F.sqrt(F.col("vx") * F.col("vy")))
    slope = F.when(usable, F.col("cov") / F.col("vx"))
    names = table.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    out = names.join(agg, on="metric", how="left")
    return out.select("metric", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
                      corr.alias("correlation"), slope.alias("slope"))


def group_percentiles(df: DataFrame, group: str, value: str, quantiles=(0.1, 0.5, 0.9),
                      accuracy: int = 10000) -> DataFrame:
    """Exact group sizes and approximate percentiles (rank error about 1/accuracy)."""
    pct = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("tiles"), pct.alias("_p"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group, F.col("tiles").cast("bigint").alias("tiles"),
                      *[F.col("_p")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


SPEED_FEATURES = ["towers_all", "towers_lte", "towers_5g", "meters_to_nearest_lte", "meters_to_nearest_5g"]


def _model_features(table: DataFrame) -> DataFrame:
    """Numeric feature columns with NULL distances replaced and flagged."""
    cols = [F.log1p(F.col(c).cast("double")).alias(f"f_{c}") for c in ("towers_all", "towers_lte", "towers_5g")]
    for c in ("meters_to_nearest_lte", "meters_to_nearest_5g"):
        cols.append(F.log1p(F.coalesce(F.col(c), F.lit(0.0))).alias(f"f_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"f_{c}_missing"))
    return table.select("*", *cols)


def speed_model(table: DataFrame, holdout_mod: int = 5, reg_param: float = 0.1) -> DataFrame:
    """Fit ln(download speed) on coverage figures; predict every tile.

    Tiles with ``tile_id % holdout_mod == 0`` are held out of training. The model
    is a ridge-regularised linear regression (Spark ML), trained on the
    executors; the label mean anchors it, so a tile without signal gets about
    the training mean.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = _model_features(table)
    names = [c for c in feats.columns if c.startswith("f_")]
    data = (VectorAssembler(inputCols=names, outputCol="features")
            .transform(feats)
            .withColumn("holdout", (F.col("tile_id") % holdout_mod) == 0)
            .withColumn("label", F.ln(F.col("avg_download_kbps").cast("double"))))
    train = data.where(~F.col("holdout") & F.col("label").isNotNull())
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                             elasticNetParam=0.0, standardization=True).fit(train)
    scored = model.transform(data)
    return scored.select("tile_id", F.exp(F.col("prediction")).alias("predicted_kbps"), "holdout")


def quarter_change(first: DataFrame, second: DataFrame) -> DataFrame:
    """Speeds and tests per ``quadkey`` in two quarters, and the change of the speeds in per cent.

    A row that was imported again, alike in all but its serial ``ogc_fid``, counts once. A tile that a quarter lacks has NULL there.
    """
    sides = []
    for quarter, tiles in (("q1", first), ("q2", second)):
        once = tiles.dropDuplicates([c for c in tiles.columns if c != "ogc_fid"])
        sides.append(once.groupBy("quadkey").agg(
            F.avg("avg_d_kbps").alias(f"download_{quarter}"), F.avg("avg_u_kbps").alias(f"upload_{quarter}"),
            F.sum("tests").alias(f"tests_{quarter}")))
    change = lambda name: F.try_divide(100.0 * (F.col(f"{name}_q2") - F.col(f"{name}_q1")), F.col(f"{name}_q1"))
    return sides[0].join(sides[1], "quadkey", "full").select(
        "quadkey", *[column for name in ("download", "upload") for column in
                     (F.col(f"{name}_q1"), F.col(f"{name}_q2"), change(name).alias(f"{name}_change_pct"))], "tests_q1", "tests_q2")
