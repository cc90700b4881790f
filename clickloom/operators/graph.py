"""Graph jobs as iterated DataFrame joins and aggregations.

Both algorithms keep one row per node in a DataFrame and update it with a
join over the edge table and a grouped aggregate per round.  Results are
checkpointed to the session's shared folder (``spark.checkpoint.dir``),
which keeps plans small and bounds what a lost executor recomputes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.session import shared_dir, stored


def _keep(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def page_rank(
    edges: DataFrame,
    src: str = "from_url",
    dst: str = "to_url",
    weight: str = "transitions",
    damping: float = 0.85,
    tol: float = 1e-9,
    max_rounds: int = 300,
    checkpoint_every: int = 8,
) -> DataFrame:
    """Weighted PageRank: ``rank(v) = (1-d)/N + d * (sum over u->v of
    rank(u) * w(u,v) / W(u) + sum over dangling d' of rank(d')/N)``.

    Nodes are every endpoint of an edge; ranks sum to 1.  Rounds stop when
    the L1 change falls below ``tol``; reaching ``max_rounds`` first raises.

    Each round is one join of the rank table with the link table, which
    also holds a zero-weight self link per node to carry the node's own row
    through, and one aggregate per target node; the rank table is read
    once per round, so persisting it is enough and a reliable checkpoint
    every ``checkpoint_every`` rounds cuts the lineage.  The L1 change and
    the dangling mass for the next round come from one small action.
    """
    spark = edges.sparkSession
    # Edges are read several times below and can be costly to compute.
    e = stored(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w")), "edges")
    out_w = e.groupBy("u").agg(F.sum("w").alias("w_out"))
    nodes = (
        e.select(F.col("u").alias("node"))
        .union(e.select(F.col("v").alias("node")))
        .distinct()
        .join(out_w.select(F.col("u").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    )
    nodes = _keep(nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "pageUrl string, rank double")
    links = (
        e.join(out_w, "u")
        .select("u", "v", (F.col("w") / F.col("w_out")).alias("p"), F.lit(False).alias("self"))
        .unionByName(nodes.select(F.col("node").alias("u"), F.col("node").alias("v"), F.lit(0.0).alias("p"), F.lit(True).alias("self")))
    )
    links = _keep(links)
    ranks = _keep(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    kept = [ranks]
    for round_no in range(1, max_rounds + 1):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            links.join(ranks.select(F.col("node").alias("u"), "rank", "dangling"), "u")
            .groupBy(F.col("v").alias("node"))
            .agg(
                F.sum(F.when(~F.col("self"), F.col("rank") * F.col("p"))).alias("c"),
                F.max(F.when(F.col("self"), F.col("rank"))).alias("old"),
                F.max(F.when(F.col("self"), F.col("dangling"))).alias("dangling"),
            )
            .select("node", "dangling", "old", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"))
        )
        new = _keep(new) if round_no % checkpoint_every == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm"),
        ).first()
        kept.append(new)
        if round_no % checkpoint_every == 0:
            for df in kept[:-1]:
                df.unpersist()
            kept = kept[-1:]
        ranks = new.drop("old")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    return ranks.select(F.col("node").alias("pageUrl"), "rank")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """Component label of every node of an undirected graph.

    ``edges`` links node ``a`` with node ``b`` (one id type; NULL ends and
    self links are ignored).  Returns ``node, label`` for every node with a
    link, where ``label`` is the smallest id of its component.

    Alternates two star steps: each node's larger neighbours, then its
    smaller ones, are linked to the smallest id around it.  A component of
    any shape becomes one star in a logarithmic number of rounds.  Each
    round moves one row per link, with a grouped minimum taken before the
    shuffle, so a hub's neighbours never meet in one task.  Rounds end only
    when no link changes; reaching ``max_rounds`` first raises.
    """
    links = _keep(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )
    seen = _fingerprint(links)
    for _ in range(max_rounds):
        links = _keep(_small_star(_large_star(links)))
        now = _fingerprint(links)
        if now == seen:
            roots = links.select(F.col("lo").alias("node")).distinct()
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("label")).union(
                roots.select("node", F.col("node").alias("label"))
            )
        seen = now
    raise RuntimeError(f"components still changing after {max_rounds} rounds")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def _large_star(links: DataFrame) -> DataFrame:
    around = links.select(F.col("hi").alias("x"), F.col("lo").alias("y")).union(links.select("lo", "lo"))
    least = around.groupBy("x").agg(F.min("y").alias("m"))
    return links.join(least, F.col("lo") == F.col("x")).select("hi", F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("hi").alias("x")).agg(F.min("lo").alias("m"))
    moved = links.join(least, F.col("hi") == F.col("x")).where(F.col("lo") != F.col("m"))
    return moved.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).union(least.select("x", "m")).distinct()


def identity_stitching(events: DataFrame) -> DataFrame:
    """Profiles joined through shared device ids, any chain length: each
    profile's person_id (smallest profile_id in its component) and the
    number of profiles in that component."""
    # Profiles sort before devices, so the smallest id of a component is a profile.
    profile, device = F.concat(F.lit("p"), "profile_id"), F.concat(F.lit("q"), "anonymous_id")
    labels = connected_components(events.select(profile.alias("a"), device.alias("b")))
    labels = labels.where(F.col("node").startswith("p")).select(
        F.expr("substring(node, 2)").alias("profile_id"), F.expr("substring(label, 2)").alias("label")
    )
    people = (
        events.where(F.col("profile_id").isNotNull()).select("profile_id").distinct()
        .join(labels, "profile_id", "left")
        .select("profile_id", F.coalesce("label", "profile_id").alias("person_id"))
    )
    people = _keep(people)
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("profiles"))
    return people.join(sizes, "person_id").select("profile_id", "person_id", "profiles")
