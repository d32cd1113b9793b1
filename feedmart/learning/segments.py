"""Channel segmentation by posting behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, avg, col, count, expr, lit, stddev_pop

from feedmart.operators.reports import filter_with_channel
from feedmart.session import materialize

FEATURE_COLUMNS = ("photo_share", "mean_log_views", "mean_log_length")
# A standard deviation this small is floating-point noise from summation order and must not be amplified by scaling.
_MIN_STDDEV = 1e-12


def compute_channel_features(messages: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS` per channel. Log transforms stop one viral or very long post from dominating."""
    return (
        filter_with_channel(messages)
        .groupBy("channel_username")
        .agg(
            expr("avg(int(has_image_attachment)) as photo_share"),
            expr("avg(log1p(greatest(message_views, 0))) as mean_log_views"),
            expr("avg(log1p(zeroifnull(message_length))) as mean_log_length"),
        )
    )


def segment_channels(
    messages: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each channel's photo, view and length features and its k-means `segment` on the standardised values."""
    stats = Observation()
    moments = (
        array(avg(name), stddev_pop(name)).alias(name) for name in FEATURE_COLUMNS
    )
    channels = materialize(
        compute_channel_features(messages).observe(
            stats, count("*").alias("channels"), *moments
        ),
        "channels",
    )
    if not stats.get["channels"]:
        return channels.withColumn("segment", lit(0))
    standardised = (
        (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in (
            (name, stats.get[name]) for name in FEATURE_COLUMNS
        )
    )
    features_df = channels.withColumn("features", array_to_vector(array(*standardised)))
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.005,
        solver="row",
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
