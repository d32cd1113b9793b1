"""Graph analysis of channels that post the same photos.

Each channel that posts a photo gets an edge to one representative channel for that photo, rather than to all the
others, so the edge count grows linearly with the number of channels sharing it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedmart.functions.paths import photo_in_path
from feedmart.operators.graphs import connected_components, page_rank
from feedmart.operators.joins import join_skewed
from feedmart.operators.ranking import first_per_key
from feedmart.session import materialize


def _channel_nodes(images: DataFrame) -> DataFrame:
    return images.selectExpr("channel_username as node").distinct()


def _first_photo_uses(images: DataFrame) -> DataFrame:
    """Return the earliest image date per photo and channel."""
    photo_uses = images.withColumn("photo", photo_in_path(col("image_path"))).filter(
        "photo is not null"
    )
    return photo_uses.groupBy("photo", col("channel_username").alias("source")).agg(
        F.min("image_date").alias("day")
    )


def _edges_to_first_channel(photo_uses: DataFrame, order_by: list[str]) -> DataFrame:
    """Build edges to each photo's first channel by `order_by` from its other channels, weighted by photo count."""
    first_channels = first_per_key(photo_uses, ["photo"], order_by).selectExpr(
        "photo", "source as target"
    )
    edges = join_skewed(photo_uses, first_channels, ["photo"]).filter(
        "source != target"
    )
    return edges.groupBy("source", "target").agg(count("*").alias("weight"))


def channel_groups(images: DataFrame) -> DataFrame:
    """Assign each channel to its connected component in the shared-photo graph, labeled by the lowest channel name."""
    images = images.filter("channel_username is not null")
    components = connected_components(
        _edges_to_first_channel(_first_photo_uses(images), ["source"])
    )
    sizes = components.groupBy(col("component").alias("group_name")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = _channel_nodes(images).join(components, "node", "left")
    members = members.selectExpr(
        "node as channel_username", "coalesce(component, node) as group_name"
    )
    members_with_size = join_skewed(members, sizes, ["group_name"], "left")
    return members_with_size.selectExpr(
        *members.columns, "coalesce(group_size, 1) as group_size"
    )


def channel_influence(images: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each channel's copier count and PageRank, with edges from copiers to a photo's earliest poster."""
    images = images.filter("channel_username is not null and image_date is not null")
    edges = materialize(
        _edges_to_first_channel(_first_photo_uses(images), ["day", "source"]),
        "photo-links",
    )
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("copiers")
    )
    ranked = page_rank(_channel_nodes(images), edges, iterations).join(
        in_degrees, "node", "left"
    )
    return ranked.selectExpr(
        "node as channel_username",
        "zeroifnull(copiers) as copiers",
        "rank as influence",
    )
