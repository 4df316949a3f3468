"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.common import prepare_workers, tasks_for
from tickcast.session import materialize

#: Members outside a group's largest component up to which they are compared as pairs.
FEW = 16
#: Members of a block; two blocks are compared in one task.
BLOCK_MEMBERS = 500
#: Members of small groups that are compared in one task.
TASK_MEMBERS = 5_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links (a, b)``; the smallest id names it.

    Alternates two steps until all links lead straight to a smallest id. Large star: every neighbour above
    an id is linked to the id's smallest neighbour. Small star: the id and its
    smaller neighbours are linked to the smallest of them. Both are a minimum per
    id, combined before the shuffle, and a join, so no task holds an id's links.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    tasks = tasks_for(edges.count())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked_to_smallest(both, tasks).where("b > id AND b > low")
        edges = large.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().coalesce(tasks)
        small = _linked_to_smallest(edges, tasks)
        edges = materialize(small.select(F.explode(F.array("b", "id")).alias("a"), F.col("low").alias("b"))
                            .where("a > b").distinct().coalesce(tasks))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        roots.coalesce(tasks))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id has one edge down, or edges from above only."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("b").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("end"))
    ends = ends.groupBy("end.id").agg(F.sum("end.down").alias("down"), F.max("end.up").alias("up"))
    return ends.where("down + up > 1").isEmpty()


def _linked_to_smallest(edges: DataFrame, tasks: int) -> DataFrame:
    """``(id, b, low)``: each edge of an id with the smallest of the id and its neighbours."""
    lows = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
    lows = lows.withColumn("low", F.least("id", "low")).coalesce(tasks)
    return edges.join(lows, F.col("a") == F.col("id")).select("id", "b", "low").coalesce(tasks)


def components_by_leaders(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                          items: Callable[[DataFrame], DataFrame],
                          alike: Callable[[pa.Array, pa.Array], np.ndarray],
                          hints: tuple[Callable, Callable] | None = None,
                          traits: tuple[DataFrame, Callable[[Column, Column], Column]] | None = None) -> DataFrame:
    """Components of similar items from groups in which similar items tend to meet.

    ``members`` has ``(band, id)``; ``verify`` keeps the similar ones of pairs
    ``(a, b)``. In a group, each member is compared with a leader, the member that
    shares the most groups, so a group of n copies costs n comparisons. A leader then
    leaves the group, as it has met all members. Groups that still span several
    components choose another leader, as long as a round finds links and at least halves
    the members of such groups; all rounds together thus carry at most twice the rows of
    ``members`` on. Members of different components that are left in a group are then all
    compared in blocks, for which ``items`` gives ``(id, item)`` of ids and ``alike`` the
    matrix of similar items of two blocks. Where only few are left, ``hints``, two such
    functions for smaller items, may first tell the pairs worth verifying.
    ``traits`` are small values ``(id, trait)`` and a test of two of them that similar
    items pass; members that fail it against their leader are not sent to ``verify``.
    Returns ``(id, component_id)`` for items with links.
    """
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(members.join(sizes, "band"))
    carried = members.count()
    tasks = tasks_for(carried)
    members = members.coalesce(tasks)
    scores = members.groupBy("id").agg(F.sum("size").alias("score")).coalesce(tasks)
    trait, passes = traits or (None, lambda one, other: F.lit(True))
    scores = (scores.join(trait, "id").coalesce(tasks) if trait is not None
              else scores.withColumn("trait", F.lit(0)))
    groups = materialize(members.drop("size").join(scores, "id").withColumns(
        {"led": F.lit(False), "component_id": F.col("id")}).coalesce(tasks))
    links = None
    while True:
        candidate = F.when(~F.col("led"), F.struct("score", (-F.col("id")).alias("low"), "component_id", "trait"))
        leaders = (groups.groupBy("band").agg(F.max(candidate).alias("first")).where("first IS NOT NULL")
                   .select("band", (-F.col("first.low")).alias("leader"),
                           F.col("first.component_id").alias("leader_component"),
                           F.col("first.trait").alias("leader_trait"))).coalesce(tasks)
        apart = F.col("component_id") != F.col("leader_component")
        met = materialize(groups.join(leaders, "band").coalesce(tasks).withColumn(
            "compare", apart & passes(F.col("trait"), F.col("leader_trait"))).drop("leader_component", "leader_trait"))
        pairs = met.where("compare").select(
            F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
        found = materialize(verify(pairs.coalesce(tasks)))
        groups = met.withColumn("led", F.col("led") | (F.col("id") == F.col("leader"))).select(*groups.columns)
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        groups = _spread_groups(groups.where("NOT led"), connected_components(links), tasks)
        before, carried = carried, groups.count()
        if 2 * carried > before:
            break
    left = _never_compared(groups, tasks)
    few, many = left.where(F.col("others") <= FEW), left.where(F.col("others") > FEW)
    for rest in (few, many):
        if not rest.isEmpty():
            found = materialize(verify(_likely_pairs(few, *(hints or (items, alike)))) if rest is few
                                else _block_links(many, items, alike))
            links = found if links is None else links.unionByName(found)
    if links is None:
        return groups.select("id", "component_id").limit(0)
    return connected_components(links)


def _spread_groups(groups: DataFrame, components: DataFrame, tasks: int) -> DataFrame:
    """The groups that span several of the components, with these."""
    groups = (groups.drop("component_id").join(materialize(components), "id", "left")
              .withColumn("component_id", F.coalesce("component_id", "id")).coalesce(tasks))
    spread = groups.groupBy("band").agg(F.min("component_id").alias("low"),
                                        F.max("component_id").alias("high"))
    spread = spread.where("low < high").select("band").coalesce(tasks)
    return materialize(groups.join(spread, "band", "left_semi").coalesce(tasks))


def _never_compared(groups: DataFrame, tasks: int) -> DataFrame:
    """Members that never led, of groups in which these span several components.

    ``other`` marks those outside the group's largest component; there are
    ``others`` of them, and ``main`` within it.
    """
    groups = groups.where("NOT led").select("band", "id", "component_id")
    parts = groups.groupBy("band", "component_id").agg(F.count("*").alias("size")).coalesce(tasks)
    parts = parts.groupBy("band").agg(F.max(F.struct("size", "component_id")).alias("largest"),
                                      F.sum("size").alias("size")).where("size > largest.size")
    return materialize(groups.join(parts.coalesce(tasks), "band").select(
        "band", "id", "component_id", (F.col("component_id") != F.col("largest.component_id")).alias("other"),
        (F.col("size") - F.col("largest.size")).alias("others"), F.col("largest.size").alias("main")))


def _dealt_blocks(members: DataFrame, items: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The members with their items, once for each pair of blocks ``low, high`` that theirs belongs to.

    Members outside the largest component are dealt into the first blocks of their
    group, and these are compared with each other and with all further blocks. A group
    no larger than a block is compared in one task, for which no member is repeated.
    """
    prepare_workers(members.sparkSession)
    first, further = (F.ceil(F.col(c) / BLOCK_MEMBERS).cast("int") for c in ("others", "main"))
    whole = F.col("others") + F.col("main") <= BLOCK_MEMBERS
    dealt = F.xxhash64("id", "band")
    placed = (members.withColumn("block", F.when(F.col("other"), F.pmod(dealt, first))
                                 .otherwise(first + F.pmod(dealt, further)).cast("int"))
              .withColumn("with", F.explode(F.sequence(
                  F.lit(0), F.when(whole, 0).otherwise(first - 1 + F.when(F.col("other"), further).otherwise(0)))))
              .select("band", F.least("block", "with").alias("low"),
                      F.when(whole, 0).otherwise(F.greatest("block", "with")).alias("high"),
                      "block", "id", "component_id"))
    return placed.join(items(members.select("id").distinct()), "id")


def _compared(rows: pa.Table, alike: Callable[[pa.Array, pa.Array], np.ndarray]) -> tuple[np.ndarray, ...]:
    """Which members of two blocks are alike and of different components, and the blocks' ids.

    Where both are the same, its members are compared with all rows.
    """
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    left = rows.filter(pa.array(rows["block"].to_numpy() == low))
    right = rows if low == high else rows.filter(pa.array(rows["block"].to_numpy() == high))
    if not len(left) or not len(right):
        return np.zeros((0, 0), bool), np.empty(0, np.int64), np.empty(0, np.int64)
    apart = left["component_id"].to_numpy()[:, None] != right["component_id"].to_numpy()
    linked = apart & alike(left["item"].combine_chunks(), right["item"].combine_chunks())
    return linked, left["id"].to_numpy(), right["id"].to_numpy()


def _likely_pairs(members: DataFrame, items: Callable[[DataFrame], DataFrame],
                  alike: Callable[[pa.Array, pa.Array], np.ndarray]) -> DataFrame:
    """Pairs ``(a, b)`` of alike members; many small groups share a task."""
    placed = _dealt_blocks(members, items)
    buckets = F.lit(1 + members.count() // TASK_MEMBERS)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("band", "low", "high")])
        keys = np.stack([rows[c].to_numpy() for c in ("band", "low", "high")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        pairs = [np.empty((0, 2), np.int64)]
        for start, stop in zip(starts, np.append(starts[1:], len(rows))):
            linked, left, right = _compared(rows.slice(start, stop - start), alike)
            a, b = np.nonzero(linked)
            pairs.append(np.stack([left[a], right[b]], axis=1))
        pairs = np.concatenate(pairs)
        return pa.table({"a": pairs.min(axis=1), "b": pairs.max(axis=1)})

    return placed.groupBy(F.pmod(F.xxhash64("band", "low", "high"), buckets)).applyInArrow(
        compare, "a bigint, b bigint").distinct()


def _block_links(members: DataFrame, items: Callable[[DataFrame], DataFrame],
                 alike: Callable[[pa.Array, pa.Array], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that join what similar members of different components join."""

    def compare(rows: pa.Table) -> pa.Table:
        links = joining_links(*_compared(rows, alike))
        return pa.table({"a": links.min(axis=1), "b": links.max(axis=1)})

    return _dealt_blocks(members, items).groupBy("band", "low", "high").applyInArrow(
        compare, "a bigint, b bigint").distinct()


def joining_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Links between rows ``left`` and columns ``right``, as few as join what all of them join."""
    sides, names, found = (linked, linked.T), (left, right), []
    fresh = [linked.any(axis=1), linked.any(axis=0)]
    for start in np.flatnonzero(fresh[0]):
        ahead = [(0, start)] if fresh[0][start] else []
        fresh[0][start] = False
        while ahead:
            side, at = ahead.pop()
            reached = np.flatnonzero(sides[side][at] & fresh[1 - side])
            fresh[1 - side][reached] = False
            found += [(names[side][at], names[1 - side][k]) for k in reached]
            ahead += [(1 - side, k) for k in reached]
    return np.array(found, np.int64).reshape(-1, 2)
