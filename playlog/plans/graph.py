"""Graph jobs over listening behaviour: song PageRank and listener communities.

Both are iterative DataFrame programs.  Each round is a join of the small,
size-checked vertex table to the edge table (the edges stay where they are),
followed by a grouped aggregation; vertex tables are checkpointed to the
shared checkpoint folder every round, so plans stay short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.session import cut_lineage, maybe_broadcast
from playlog.sources import tables

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ROUNDS = 1_000


def song_transitions(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the song-to-song transition graph.

    Nodes are distinct (artist, song) pairs with an integer id.  Within a
    session, a play and the session's play with the next larger
    ``itemInSession`` give one transition; weights count transitions.  Exact
    repeated rows count once.
    """
    p = plays.where(F.col("artist").isNotNull() & F.col("song").isNotNull()).dropDuplicates()
    nodes = p.select("artist", "song").distinct()
    nodes = nodes.withColumn("id", F.xxhash64("artist", "song"))
    keyed = p.where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()).select(
        "sessionId", "itemInSession", F.xxhash64("artist", "song").alias("id"))
    # The next position of each play in its session (positions, not rows, so ties all link).
    positions = keyed.select("sessionId", "itemInSession").distinct()
    w = Window.partitionBy("sessionId").orderBy("itemInSession")
    nxt = positions.withColumn("_next", F.lead("itemInSession").over(w)).where(F.col("_next").isNotNull())
    src = keyed.join(nxt, ["sessionId", "itemInSession"]).select("sessionId", "_next", F.col("id").alias("src"))
    dst = keyed.select("sessionId", F.col("itemInSession").alias("_next"), F.col("id").alias("dst"))
    edges = src.join(dst, ["sessionId", "_next"]).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
             max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Weighted PageRank with dangling mass spread uniformly; ranks sum to 1.

    Iterates from the uniform vector until the L1 change between rounds is
    below `tolerance`.  Edge weights are normalized by out-weight once; each
    round joins the rank table (broadcast after a size check) to the edges.
    """
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    norm = cut_lineage(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")))
    # Each node carries whether it has out-edges, so one aggregation per round
    # gives both the dangling mass and the change between rounds.
    ids = cut_lineage(nodes.select("id").distinct().join(out_w.select(F.col("src").alias("id"), F.lit(False).alias("_d")),
                                                         "id", "left").select("id", F.coalesce("_d", F.lit(True)).alias("dangling")))
    n, dangling = ids.agg(F.count(F.lit(1)), F.sum(F.col("dangling").cast("int"))).first()
    dangling = dangling / n
    ranks = cut_lineage(ids.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(max_rounds):
        r = maybe_broadcast(ranks.select(F.col("id").alias("src"), "rank"))
        flow = norm.join(r, "src").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("p") * F.col("rank")).alias("_in"))
        new = cut_lineage(ranks.join(flow, "id", "left").select(
            "id", "dangling", F.col("rank").alias("_old"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n)))
            .alias("rank")))
        delta, dangling = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))),
                                  F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).first()
        ranks = new.drop("_old")
        if delta < tolerance:
            return ranks.select("id", "rank")
    raise RuntimeError(f"ranks still changed by {delta} after {max_rounds} rounds")


def song_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of songs over listeners' song-to-song transitions (damping 0.85)."""
    plays = tables.listen_events(spark, root)
    nodes, edges = song_transitions(plays)
    nodes = cut_lineage(nodes)
    ranks = pagerank(nodes, cut_lineage(edges))
    return nodes.join(ranks, "id").select("artist", "song", "rank")


def listening_graph(plays: DataFrame) -> DataFrame:
    """Weighted user-song edges: log plays times the song's inverse listener frequency.

    Down-weighting songs everyone plays keeps one hit from pulling every
    listener into a single community.
    """
    p = plays.where(F.col("userId").isNotNull() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    us = p.groupBy("userId", F.xxhash64("artist", "song").alias("song_key")).agg(F.count(F.lit(1)).alias("n"))
    users = us.select("userId").distinct().count()
    listeners = us.groupBy("song_key").agg(F.count(F.lit(1)).alias("_l"))
    idf = F.log(F.lit(float(users) + 1.0) / F.col("_l"))
    return us.join(listeners, "song_key").select("userId", "song_key", (F.log1p("n") * idf).alias("w")) \
        .where(F.col("w") > 0)


def label_propagation(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Communities by label propagation over the user-song bipartite graph.

    Each round, every song takes the label with the largest total vote among
    its listeners, where a user's votes are their edge weights normalized to
    sum to one (so an account that plays everything has one vote, spread
    thin), then every user takes the label with the largest total weight
    among their songs (ties go to the smallest label).  Rounds
    are grouped aggregations keyed by (song, label) and (user, label), so a
    song with millions of listeners is combined before the shuffle; user
    pairs are never formed.  Stops when no user changes label, and raises if
    labels still change after `max_rounds`.
    """
    totals = edges.groupBy("userId").agg(F.sum("w").alias("_t"))
    edges = cut_lineage(edges.join(totals, "userId").withColumn("v", F.col("w") / F.col("_t")).drop("_t"))
    labels = cut_lineage(edges.select("userId").distinct().withColumn("label", F.col("userId")))
    for _ in range(max_rounds):
        song_votes = (edges.join(labels, "userId").groupBy("song_key", "label").agg(F.sum("v").alias("s")))
        song_label = song_votes.groupBy("song_key").agg(
            F.max_by("label", F.struct("s", -F.col("label"))).alias("label"))
        user_votes = (edges.join(song_label, "song_key").groupBy("userId", "label").agg(F.sum("w").alias("s")))
        new = cut_lineage(user_votes.groupBy("userId").agg(
            F.max_by("label", F.struct("s", -F.col("label"))).alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "_old"), "userId") \
            .where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"labels still changed after {max_rounds} rounds")


def listener_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of listeners with similar taste, with each community's size."""
    labels = label_propagation(listening_graph(tables.listen_events(spark, root)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select("userId", F.col("label").alias("community"), "community_size")
