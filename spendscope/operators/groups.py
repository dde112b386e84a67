"""Community groups: statistics, membership lists, leaderboards and overlaps.

*Joined rows* pair each membership row with the account row of its player; members
without an account drop out and repeated membership rows count each time.  The join is
keyed by ``steamid`` (players hold a bounded number of groups), and every per-group figure
is an aggregate with a map-side partial step, so the group holding a fifth of all
memberships is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.stats import descending, ranked_top
from spendscope.session import materialise

LEADERBOARD_METRICS = ["NumberOfMembers", "AverageMemberNetWorth", "NetWorthOfGroup"]


def membership_rows(accounts: DataFrame, group_members: DataFrame) -> DataFrame:
    """Membership rows joined to their player's account row."""
    return group_members.select("steamid", "groupid").join(
        accounts.select("steamid", "NumberOfGamesOwned", "NetWorth", "TotalPlayTime"), "steamid"
    )


def group_statistics(accounts: DataFrame, group_members: DataFrame) -> DataFrame:
    """Per group: members, and mean and total of members' value, games and play time."""
    joined = membership_rows(accounts, group_members)
    return joined.groupBy("groupid").agg(
        F.count(F.lit(1)).alias("NumberOfMembers"),
        # mean over non-null values, taken on the double of the exact decimal sum
        F.try_divide(F.sum("NetWorth").cast("double"), F.count("NetWorth")).alias("AverageMemberNetWorth"),
        F.sum("NetWorth").cast("decimal(32,2)").alias("NetWorthOfGroup"),
        F.avg("NumberOfGamesOwned").alias("AverageNumberOfGames"),
        F.sum("NumberOfGamesOwned").alias("TotalNumberOfGames"),
        F.avg("TotalPlayTime").alias("AverageTotalPlayTime"),
        F.sum("TotalPlayTime").alias("TotalPlayTime"),
    )


def users_number_of_groups(accounts: DataFrame, group_members: DataFrame) -> DataFrame:
    """Per player in at least one group: group count with the player's account figures.

    Memberships are counted per player before meeting the accounts (aggregate, then join),
    which is valid because accounts hold one row per player.
    """
    counts = group_members.groupBy("steamid").agg(F.count(F.lit(1)).alias("NumberOfGroups"))
    return counts.join(accounts, "steamid").select(
        "steamid", "NumberOfGroups", "NumberOfGamesOwned", "TotalPlayTime", "NetWorth"
    )


def groups_players(accounts: DataFrame, group_members: DataFrame) -> DataFrame:
    """Per group: member ids ascending (repeats kept) and their number.

    A group's list is one row, so its size is bounded by what one row can hold; the count is
    taken separately from the list, never derived from it.
    """
    joined = membership_rows(accounts, group_members)
    return joined.groupBy("groupid").agg(
        F.sort_array(F.collect_list("steamid")).alias("Members"),
        F.count(F.lit(1)).alias("NumberOfMembers"),
    )


def groups_players_chunked(accounts: DataFrame, group_members: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Per group, its sorted member ids in chunks of ``chunk_size``, the last one shorter.

    The bounded-row form of ``groups_players`` for groups too large for one row.  Memberships
    are sorted by (groupid, steamid) over all tasks, so a large group spreads over many.  Each
    task counts its piece of a group; the counts alone give every piece's first position, and
    chunks are cut at fixed positions.  So the rows don't depend on the number of tasks.  Output:
    ``groupid``, ``chunk_no`` (from 1, in id order), ``Members`` (ascending, repeats kept) and
    ``NumberOfMembers`` of the whole group.
    """
    joined = membership_rows(accounts, group_members).select("groupid", "steamid")
    ranged = materialise(
        joined.repartitionByRange("groupid", "steamid").withColumn("part", F.spark_partition_id()), "sorted-members"
    )
    pieces = ranged.groupBy("groupid", "part").agg(F.count(F.lit(1)).alias("n"))
    of_group = Window.partitionBy("groupid")
    earlier = of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialise(pieces.select(
        "groupid", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(of_group).alias("NumberOfMembers"),
    ), "member-positions")
    in_piece = Window.partitionBy("groupid", "part").orderBy("steamid")
    position = F.col("before") + F.col("k") - 1
    return (
        ranged.withColumn("k", F.row_number().over(in_piece)).join(starts, ["groupid", "part"])
        .groupBy("groupid", (F.floor(position / chunk_size) + 1).cast("int").alias("chunk_no"), "NumberOfMembers")
        .agg(F.sort_array(F.collect_list("steamid")).alias("Members"))
        .select("groupid", "chunk_no", "Members", "NumberOfMembers")
    )


def players_groups(accounts: DataFrame, group_members: DataFrame) -> DataFrame:
    """Per player: group ids ascending (repeats kept) and their number."""
    joined = membership_rows(accounts, group_members)
    return joined.groupBy("steamid").agg(
        F.sort_array(F.collect_list("groupid")).alias("groups"),
        F.count(F.lit(1)).alias("NumberOfGroups"),
    )


def group_leaderboards(group_stats: DataFrame, limit: int = 30) -> DataFrame:
    """Top groups by member count, average member value and total value.

    Each board is a top-k (``TakeOrderedAndProject``), so no global sort of all groups.
    Every board carries all three metrics, so the three read one identical aggregate and
    Spark computes the group statistics once and reuses them.
    """
    base = group_stats.select("groupid", *[F.col(m).cast("double").alias(m) for m in LEADERBOARD_METRICS])
    boards = []
    for metric in LEADERBOARD_METRICS:
        ranked = ranked_top(base, [*descending(F.col(metric)), F.col("groupid")], limit)
        boards.append(ranked.select(F.lit(metric).alias("metric"), "rank", "groupid", F.col(metric).alias("value")))
    out = boards[0]
    for board in boards[1:]:
        out = out.unionByName(board)
    return out


def _pair_counts(members: DataFrame) -> DataFrame:
    """Shared members per pair of groups, from distinct (player, group) rows.

    Players holding the same set of groups are merged and counted once, and pairs are
    formed per distinct set, weighted by its players; the pair count then aggregates with a
    map-side partial step.
    """
    sets = (
        members.groupBy("steamid")
        .agg(F.sort_array(F.collect_list("groupid")).alias("gs"))
        .where(F.size("gs") >= 2)
        .groupBy("gs")
        .agg(F.count(F.lit(1)).alias("players"))
    )
    return (
        sets.select("players", "gs", F.posexplode("gs").alias("i", "a"))
        .select("players", "a", F.explode(F.slice("gs", F.col("i") + 2, F.size("gs"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("players").alias("shared_members"))
    )


def group_overlap_top_pairs(group_members: DataFrame, limit: int = 30, seed_groups: int = 64) -> DataFrame:
    """The pairs of groups sharing the most distinct members.

    A pair shares at most as many members as its smaller group, so small groups cannot
    reach the top.  Two passes make that exact:

    1. among the ``seed_groups`` largest groups, the ``limit``-th best overlap ``t`` is a
       lower bound on the true ``limit``-th best, since those pairs are real pairs (``t`` is
       1 when they give fewer than ``limit`` pairs);
    2. every pair of the true top shares at least ``t`` members, so both its groups hold at
       least ``t``: pairs are counted among the groups of size ``>= t`` only.

    Pairs are never formed for a group that cannot make the top, and only the ``limit``
    overlaps of step 1 reach the driver.
    """
    members = group_members.select("steamid", "groupid").distinct()
    # written, so that the join by groupid shuffles both sides and a very large group's rows can be split
    sizes = materialise(members.groupBy("groupid").agg(F.count(F.lit(1)).alias("size")), "group-sizes")
    seeds = sizes.orderBy(F.desc("size"), F.asc("groupid")).limit(seed_groups).select("groupid")
    seed_pairs = _pair_counts(members.join(F.broadcast(seeds), "groupid"))
    found = [r[0] for r in seed_pairs.orderBy(F.desc("shared_members")).limit(limit).select("shared_members").collect()]
    threshold = min(found) if len(found) >= limit else 1
    candidates = sizes.where(F.col("size") >= threshold).select("groupid")
    pairs = _pair_counts(members.join(candidates, "groupid"))
    top = ranked_top(pairs, [-F.col("shared_members"), F.col("a"), F.col("b")], limit)
    return top.select(
        "rank",
        F.col("a").alias("groupid_a"),
        F.col("b").alias("groupid_b"),
        F.col("shared_members").cast("long").alias("shared_members"),
    )


GROUP_STATISTICS_SQL = """
WITH t AS (
  SELECT o.steamid, count(*) AS games, sum(a.price) AS networth, sum(o.playtime_forever) AS playtime
  FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
acc AS (SELECT t.* FROM t WHERE t.steamid IN (SELECT steamid FROM player_summaries))
SELECT m.groupid, count(*)::BIGINT AS NumberOfMembers,
       (sum(acc.networth)::DOUBLE / count(acc.networth)) AS AverageMemberNetWorth,
       sum(acc.networth)::DECIMAL(32,2) AS NetWorthOfGroup,
       avg(acc.games) AS AverageNumberOfGames, sum(acc.games)::BIGINT AS TotalNumberOfGames,
       avg(acc.playtime) AS AverageTotalPlayTime, sum(acc.playtime)::BIGINT AS TotalPlayTime
FROM group_members m JOIN acc ON acc.steamid = m.steamid
GROUP BY m.groupid
"""

USERS_NUMBER_OF_GROUPS_SQL = """
WITH t AS (
  SELECT o.steamid, count(*) AS games, sum(a.price) AS networth, sum(o.playtime_forever) AS playtime
  FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
acc AS (SELECT t.* FROM t WHERE t.steamid IN (SELECT steamid FROM player_summaries))
SELECT m.steamid, count(*)::BIGINT AS NumberOfGroups, any_value(acc.games)::BIGINT AS NumberOfGamesOwned,
       any_value(acc.playtime)::BIGINT AS TotalPlayTime, any_value(acc.networth)::DECIMAL(22,2) AS NetWorth
FROM group_members m JOIN acc ON acc.steamid = m.steamid
GROUP BY m.steamid
"""

GROUP_OVERLAP_TOP_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT steamid, groupid FROM group_members),
p AS (SELECT x.groupid AS groupid_a, y.groupid AS groupid_b, count(*)::BIGINT AS shared_members
      FROM m x JOIN m y ON x.steamid = y.steamid AND x.groupid < y.groupid
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY shared_members DESC, groupid_a, groupid_b) AS rank FROM p)
SELECT rank::INTEGER AS rank, groupid_a, groupid_b, shared_members FROM r WHERE rank <= 30
"""

GROUP_LEADERBOARDS_SQL = "WITH gs AS (" + GROUP_STATISTICS_SQL + """),
b AS (SELECT 'NumberOfMembers' AS metric, groupid, NumberOfMembers::DOUBLE AS value FROM gs
      UNION ALL SELECT 'AverageMemberNetWorth', groupid, AverageMemberNetWorth::DOUBLE FROM gs
      UNION ALL SELECT 'NetWorthOfGroup', groupid, NetWorthOfGroup::DOUBLE FROM gs),
r AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, groupid) AS rank FROM b)
SELECT metric, rank::INTEGER AS rank, groupid, value FROM r WHERE rank <= 30
"""
