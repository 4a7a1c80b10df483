"""Graph analytics as iterative DataFrame jobs: connected components and PageRank.

Both iterate joins and aggregations and cut lineage with reliable ``checkpoint()`` into
the session's checkpoint folder, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.functions.names import NAME_RULES, NameRule, with_canonical_name
from marklake.functions.text import fold_text
from marklake.workspace import checkpoint_root, stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Labels each node with the smallest node of its connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``. Each round gives a
    node the smallest label among its neighbours and among its label's own label, and hands
    the same label to the node that named the old one. So whole groups take a smaller label
    at once, and long chains are labelled in few rounds. The join of a round is of two stored
    tables, so adaptive execution can split a node with very many neighbours. The result has
    ``node`` and ``component``.
    """
    known = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    both = known.unionByName(known.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = stored(both.distinct(), "components")
    labels = stored(links.groupBy(F.col("src").alias("node")).agg(F.least("src", F.min("dst")).alias("label")), "components")
    before = None
    while True:
        count, mark = labels.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "label"))).first()
        if not count or mark == before:
            break
        before = mark
        pointers = labels.select(F.col("node").alias("src"), F.col("label").alias("dst"), F.col("label").alias("old"))
        heard = links.unionByName(pointers, allowMissingColumns=True).join(labels.withColumnRenamed("node", "dst"), "dst")
        least = heard.groupBy("src").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        told = least.select(F.explode(F.array("src", "old")).alias("node"), "label")
        labels = stored(told.groupBy("node").agg(F.min("label").alias("label")), "components")
    labelled = nodes.select("node").distinct().join(labels, "node", "left")
    return labelled.select("node", F.coalesce("label", "node").alias("component"))


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Adds ``component_size``: nodes sharing the component.

    Both sides of the join are stored, so a giant component is split over tasks.
    """
    components = stored(components, "components")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return components.join(stored(sizes, "components"), "component")


def star_edges(memberships: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Links every member of a group to the group's smallest member: connectivity of a
    clique in (members - 1) edges, without enumerating pairs. Both sides of the join are
    stored, so a group with very many members is split over tasks."""
    memberships = stored(memberships, "star_edges")
    low = stored(memberships.groupBy(group_col).agg(F.min(node_col).alias("__hub")), "star_edges")
    return (
        memberships.join(low, group_col)
        .where(F.col(node_col) != F.col("__hub"))
        .select(F.col(node_col).alias("src"), F.col("__hub").alias("dst"))
        .distinct()
    )


def agent_components(interested_party: DataFrame) -> DataFrame:
    """Groups of agents linked by acting on the same applications, labelled by smallest agent."""
    rows = interested_party.where(F.col("agent_number").isNotNull())
    nodes = rows.select(F.col("agent_number").alias("node")).distinct()
    members = rows.where(F.col("application_number").isNotNull()).select("application_number", "agent_number").distinct()
    edges = star_edges(members, "application_number", "agent_number")
    comps = with_component_sizes(connected_components(nodes, edges))
    return comps.select(
        F.col("node").alias("agent_number"), "component", "component_size"
    )


def party_entity_resolution(interested_party: DataFrame) -> DataFrame:
    """Folded party names linked by a shared folded postal code and first address line."""
    rows = interested_party.select(
        fold_text("party_name").alias("name_key"),
        fold_text("party_postal_code").alias("postal"),
        fold_text("party_address_line1").alias("address"),
    ).where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    nodes = rows.select(F.col("name_key").alias("node")).distinct()
    located = rows.where(
        F.col("postal").isNotNull() & (F.col("postal") != "") & F.col("address").isNotNull() & (F.col("address") != "")
    ).select(F.concat_ws("\u0000", "postal", "address").alias("place"), "name_key").distinct()
    edges = star_edges(located, "place", "name_key")
    comps = with_component_sizes(connected_components(nodes, edges))
    return comps.select(
        F.col("node").alias("name_key"),
        F.col("component").alias("entity_key"),
        F.col("component_size").alias("entity_size"),
    )


def application_families(application_main: DataFrame) -> DataFrame:
    """Applications connected by association or division, also through numbers without a row.

    A family is named by the smallest of its numbers that has a row, and its size counts those.
    """
    number = F.col("application_number")
    named = [F.col(c) for c in ("associated_application_number", "divisional_application_number")]
    edges = application_main.select(number.alias("src"), F.explode(F.array(*named)).alias("dst")).where("dst is not null")
    members = stored(connected_components(application_main.select(number.alias("node")), edges), "components")
    families = members.groupBy("component").agg(F.min("node").alias("family_number"), F.count(F.lit(1)).alias("family_size"))
    joined = members.join(stored(families, "components"), "component")
    return joined.select(F.col("node").alias("application_number"), "family_number", "family_size")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, block: int = 10, salt_links: int = 100_000
) -> DataFrame:
    """PageRank with dangling mass spread evenly, to its fixed point.

    ``edges`` has ``src``, ``dst`` and ``weight``; nodes are all endpoints. The ranks
    solve r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N), D being the rank held by
    nodes without out-edges. Because teleport and dangling mass are both spread evenly, r
    is proportional to the solution x of x(v) = (1 - d)/N + d * sum_u x(u) w(u,v)/W(u):
    so each round is one join and one aggregation with no global sum, and x is normalised
    once at the end. Rounds are checkpointed every ``block`` rounds, stopping once the L1
    change over a block is below ``tolerance``.

    The links of one node are dealt over a salt for every ``salt_links`` of them, and its
    rank is repeated for each, so no task gets all links of a node with very many.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = stored(edges, "pagerank")
    salts = F.ceil(F.count(F.lit(1)) / salt_links).cast("int").alias("salts")
    out_w = stored(edges.groupBy("src").agg(F.sum("weight").alias("__w"), salts), "pagerank")
    salt = F.pmod(F.xxhash64("dst"), "salts").cast("int").alias("salt")
    links = edges.join(out_w, "src").select("src", salt, "dst", (F.col("weight") / F.col("__w")).alias("p")).checkpoint()
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), "salts"), "node", "left").fillna(1, ["salts"]).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    teleport = F.lit((1 - damping) / n)
    x = nodes.select("node", "salts", teleport.alias("x"))
    each_salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    while True:
        prev = x
        for _ in range(block):
            flow = (
                links.join(x.select(F.col("node").alias("src"), "x", each_salt), ["src", "salt"])
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("x") * F.col("p")).alias("__in"))
            )
            x = nodes.join(flow, "node", "left").select(
                "node", "salts", (teleport + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("x")
            )
        x = x.checkpoint()
        change = prev.select("node", F.col("x").alias("__prev")).join(x, "node").agg(
            F.sum(F.abs(F.col("x") - F.col("__prev")))
        ).first()[0]
        if change is None or change < tolerance:
            break
    total = x.select(F.sum("x"))
    return x.select("node", (F.col("x") / total.scalar()).alias("rank"))


def opposition_influence_rank(opposition_case: DataFrame, rules: Sequence[NameRule] = NAME_RULES) -> DataFrame:
    """PageRank of canonical parties over plaintiff -> defendant oppositions, weighted by rows."""
    by_raw = opposition_case.groupBy("contact_name_of_plaintiff", "contact_name_of_defendant").agg(
        F.count(F.lit(1)).alias("__n")
    )
    named = with_canonical_name(by_raw, "contact_name_of_plaintiff", "src", rules)
    named = with_canonical_name(named, "contact_name_of_defendant", "dst", rules)
    edges = (
        named.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.sum("__n").cast("double").alias("weight"))
    )
    return pagerank(edges).select(F.col("node").alias("name"), F.col("rank").cast("double"))
