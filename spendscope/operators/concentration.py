"""How concentrated library value is: population totals, tail shares and decile bands.

Breaks are exact rank percentiles of the non-null values (``functions.stats``).  Each
report is one aggregate over the ranked histogram of values: breaks, totals and every band
come out of the same pass, whatever the number of bands, with no second scan of the
accounts, no subquery and no driver round trip.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.stats import rank_of, ranked_values, value_at

TAIL_PROBABILITIES = ["0.25", "0.5", "0.75", "0.9", "0.93", "0.95", "0.97", "0.99", "0.999"]
DECILE_PROBABILITIES = ["0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9"]


def _ranked(accounts: DataFrame, value: str) -> DataFrame:
    return ranked_values(accounts, [value])


def _band(cond: Column) -> list[Column]:
    """Rows and value sum of the histogram rows meeting ``cond`` (null sum when none)."""
    return [
        F.sum(F.when(cond, F.col("n")).otherwise(0)),
        F.sum(F.when(cond, F.col("v") * F.col("n"))),
    ]


def _share_columns(count: Column, total: Column, n: Column, grand_total: Column) -> list[Column]:
    return [
        count.cast("long").alias("NumberOfUsers"),
        total.cast("decimal(32,2)").alias("TotalNetWorth"),
        F.try_divide(count.cast("double"), n.cast("double")).alias("PercentOfUsers"),
        F.when(grand_total != 0, F.try_divide(total.cast("double"), grand_total.cast("double"))).alias("PercentOfNetWorth"),
    ]


def population_totals(accounts: DataFrame, value: str = "NetWorth") -> DataFrame:
    """Accounts and total value, the denominators of the concentration report."""
    return accounts.agg(
        F.count(F.lit(1)).alias("NumberOfUsers"),
        F.sum(value).cast("decimal(32,2)").alias("TotalNetWorth"),
    ).select(
        "NumberOfUsers", "TotalNetWorth",
        F.lit(1.0).alias("PercentOfUsers"), F.lit(1.0).alias("PercentOfNetWorth"),
        F.lit("AllUsers").alias("Percentile"),
    )


def _label(prefix: str, percent: Decimal) -> str:
    return f"{prefix}: {percent.quantize(Decimal('0.1'))}"


def concentration_tails(accounts: DataFrame, value: str = "NetWorth") -> DataFrame:
    """Users and value strictly below and strictly above each tail percentile.

    Rows equal to a break are in neither side, so the two shares need not add to one.  With
    ``r = ceil(p * m)``, a value lies below the break when its running count is under ``r``
    and above it when the running count before it reaches ``r``.
    """
    cum, n = F.col("cum"), F.col("n")
    aggs = [F.sum("n").alias("N"), F.sum(F.col("v") * n).alias("T")]
    for i, p in enumerate(TAIL_PROBABILITIES):
        r = rank_of(p, F.col("m"))
        below_n, below_v = _band(cum < r)
        above_n, above_v = _band(cum - n >= r)
        aggs += [
            below_n.alias(f"bn{i}"), below_v.alias(f"bv{i}"), above_n.alias(f"tn{i}"), above_v.alias(f"tv{i}"),
            value_at(p).alias(f"b{i}"),
        ]
    agg = _ranked(accounts, value).agg(*aggs)
    rows = []
    for i, p in enumerate(TAIL_PROBABILITIES):
        pd = Decimal(p)
        for side, prefix, percent in (("bottom", "Bottom", pd * 100), ("top", "Top", (1 - pd) * 100)):
            key = "bn" if side == "bottom" else "tn"
            val = "bv" if side == "bottom" else "tv"
            rows.append(
                F.struct(
                    F.lit(side).alias("side"),
                    F.lit(float(pd)).alias("quantile"),
                    F.col(f"b{i}").cast("decimal(22,2)").alias("break_value"),
                    *_share_columns(F.col(f"{key}{i}"), F.col(f"{val}{i}"), F.col("N"), F.col("T")),
                    F.lit(_label(prefix, percent)).alias("Percentile"),
                )
            )
    return agg.select(F.inline(F.array(*rows)))


def group_value_concentration(statistics: DataFrame, top_percents: tuple[int, ...] = (1, 10)) -> DataFrame:
    """Share of all groups' value held by the groups strictly above each top percentile.

    A player in several groups counts in each.  Groups without a value count as groups only.
    """
    ranked = ranked_values(statistics, ["NetWorthOfGroup"])
    figures = []
    for percent in top_percents:
        rank = rank_of(Decimal(100 - percent) / 100, F.col("m"))
        count, total = _band(F.col("cum") - F.col("n") >= rank)
        figures.append(F.struct(
            F.lit(percent).alias("top_percent"), F.min(F.when(F.col("cum") >= rank, F.col("v"))).cast("decimal(32,2)").alias("break_value"),
            F.coalesce(count, F.lit(0)).alias("groups"), total.cast("decimal(38,2)").alias("TotalNetWorth"),
        ))
    everything = ranked.agg(
        F.array(*figures).alias("tops"), F.sum("n").alias("n"), F.sum(F.col("v") * F.col("n")).alias("t")
    )
    return everything.select("n", "t", F.inline("tops")).select(
        "top_percent", "break_value", F.col("groups").cast("long").alias("NumberOfGroups"), "TotalNetWorth",
        F.try_divide(F.col("groups").cast("double"), F.col("n").cast("double")).alias("PercentOfGroups"),
        F.try_divide(F.col("TotalNetWorth").cast("double"), F.col("t").cast("double")).alias("PercentOfNetWorth"),
    )


def value_inequality(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """The Gini coefficient of library value over all accounts and within each country.

    ``profiles`` holds one current row per player.  Accounts are first counted by value, so the
    ordered window of a country holds its distinct values and not its players.
    """
    valued = accounts.where("NetWorth IS NOT NULL").select("steamid", "NetWorth")
    everyone = ranked_values(valued, ["NetWorth"]).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("loccountrycode"), "v", "n", "cum", "m"
    )
    by_value = valued.join(profiles.select("steamid", "loccountrycode"), "steamid").groupBy(
        "loccountrycode", F.col("NetWorth").alias("v")
    ).agg(F.count(F.lit(1)).alias("n"))
    country = Window.partitionBy("loccountrycode")
    within = by_value.select(
        F.lit("country").alias("scope"), "loccountrycode", "v", "n",
        F.sum("n").over(country.orderBy("v")).alias("cum"), F.sum("n").over(country).alias("m"),
    )
    n, cum, m = F.col("n"), F.col("cum"), F.col("m")
    # the ranks i of n equal values add up to n (2i - m - 1) = n (2 cum - n - m)
    weighted = F.sum(F.col("v") * (n * (2 * cum - n - m)).cast("decimal(20,0)")).cast("double")
    figures = [
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("players"),
        F.try_divide(weighted, (F.sum("n") * F.sum(F.col("v") * n)).cast("double")).alias("gini"),
    ]
    total = everyone.agg(*figures).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("loccountrycode"), "players", "gini")
    return total.unionByName(within.groupBy("scope", "loccountrycode").agg(*figures))


def _decile_label(band: int) -> str:
    if band == 1:
        return "10%"
    if band == 10:
        return "90% - 100"
    return f"0.{band - 1} to 0.{band}"


def concentration_deciles(accounts: DataFrame, value: str = "NetWorth", overlap: bool = False) -> DataFrame:
    """Users and value in ten bands between the value deciles.

    By default bands are disjoint: ``(-inf, q1]``, ``(q(k-1), q(k)]``, ``(q9, inf)``, so band
    counts add to the non-null values and band sums to the total.  ``overlap=True`` gives the
    legacy report's bands, closed at both ends with band 1 starting at zero: a row on a
    break counts in every band that touches it and negative values fall in none.

    In running counts (``r_k = ceil(k m / 10)``): ``v <= q_k`` when the count before ``v`` is
    under ``r_k``; ``v > q_k`` when it reaches ``r_k``; ``v >= q_k`` when the count through
    ``v`` reaches ``r_k``.
    """
    cum, n, v = F.col("cum"), F.col("n"), F.col("v")
    before = cum - n
    ranks = {k: rank_of(DECILE_PROBABILITIES[k - 1], F.col("m")) for k in range(1, 10)}
    aggs = [F.sum("n").alias("N"), F.sum(v * n).alias("T")]
    for k in range(1, 10):
        aggs.append(value_at(DECILE_PROBABILITIES[k - 1]).alias(f"q{k}"))
    for band in range(1, 11):
        if band == 1:
            cond = (before < ranks[1]) & (v >= 0) if overlap else before < ranks[1]
        elif band == 10:
            cond = before >= ranks[9]
        elif overlap:
            cond = (cum >= ranks[band - 1]) & (before < ranks[band])
        else:
            cond = (before >= ranks[band - 1]) & (before < ranks[band])
        count, total = _band(cond & v.isNotNull())
        aggs += [count.alias(f"c{band}"), total.alias(f"v{band}")]
    agg = _ranked(accounts, value).agg(*aggs)
    rows = [
        F.struct(
            F.lit(band).alias("band"),
            (F.col(f"q{band - 1}") if band > 1 else F.lit(None)).cast("decimal(22,2)").alias("lower"),
            (F.col(f"q{band}") if band < 10 else F.lit(None)).cast("decimal(22,2)").alias("upper"),
            *_share_columns(F.col(f"c{band}"), F.col(f"v{band}"), F.col("N"), F.col("T")),
            F.lit(_decile_label(band)).alias("Grouping"),
        )
        for band in range(1, 11)
    ]
    return agg.select(F.inline(F.array(*rows)))


def approx_value_quantiles(accounts: DataFrame, value: str = "NetWorth", accuracy: int = 100000) -> DataFrame:
    """Approximate percentiles of value (the report's breaks) from one mergeable sketch.

    ``percentile_approx`` returns data values with rank error at most ``1/accuracy`` of the
    values; one sketch serves both probability sets.
    """
    sets = [("tails", TAIL_PROBABILITIES), ("deciles", DECILE_PROBABILITIES)]
    probs = sorted({Decimal(p) for _, ps in sets for p in ps})
    agg = accounts.agg(F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("q"))
    rows = [
        F.struct(
            F.lit(name).alias("probability_set"),
            F.lit(float(Decimal(p))).alias("quantile"),
            F.get(F.col("q"), probs.index(Decimal(p))).cast("decimal(22,2)").alias("value"),
        )
        for name, ps in sets
        for p in ps
    ]
    return agg.select(F.inline(F.array(*rows)))


_ACCOUNT_CTE = """
t AS (
  SELECT o.steamid, sum(a.price) AS networth
  FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
acc AS (SELECT t.networth AS NetWorth FROM t WHERE t.steamid IN (SELECT steamid FROM player_summaries)),
srt AS (SELECT NetWorth, row_number() OVER (ORDER BY NetWorth) AS rk FROM acc WHERE NetWorth IS NOT NULL),
m AS (SELECT count(*) AS m FROM srt),
tot AS (SELECT count(*) AS n, sum(NetWorth) AS T FROM acc)
"""

POPULATION_TOTALS_SQL = "WITH " + _ACCOUNT_CTE + """
SELECT n::BIGINT AS NumberOfUsers, T::DECIMAL(32,2) AS TotalNetWorth, 1.0::DOUBLE AS PercentOfUsers,
       1.0::DOUBLE AS PercentOfNetWorth, 'AllUsers' AS Percentile FROM tot
"""

CONCENTRATION_TAILS_SQL = "WITH " + _ACCOUNT_CTE + """,
p AS (SELECT * FROM (VALUES (0.25), (0.5), (0.75), (0.9), (0.93), (0.95), (0.97), (0.99), (0.999)) v(p)),
b AS (SELECT p.p, (SELECT NetWorth FROM srt WHERE rk = ceil(p.p * m.m)) AS b FROM p, m),
s AS (SELECT 'bottom' AS side, b.p, b.b, count(acc.NetWorth) AS c, sum(acc.NetWorth) AS v,
             'Bottom: ' || round(b.p * 100, 1)::DECIMAL(6,1)::VARCHAR AS label
      FROM b LEFT JOIN acc ON acc.NetWorth < b.b GROUP BY b.p, b.b
      UNION ALL
      SELECT 'top', b.p, b.b, count(acc.NetWorth), sum(acc.NetWorth),
             'Top: ' || round((1 - b.p) * 100, 1)::DECIMAL(6,1)::VARCHAR
      FROM b LEFT JOIN acc ON acc.NetWorth > b.b GROUP BY b.p, b.b)
SELECT s.side, s.p::DOUBLE AS quantile, s.b::DECIMAL(22,2) AS break_value, s.c::BIGINT AS NumberOfUsers,
       s.v::DECIMAL(32,2) AS TotalNetWorth, s.c::DOUBLE / tot.n AS PercentOfUsers,
       CASE WHEN tot.T <> 0 THEN s.v::DOUBLE / tot.T::DOUBLE END AS PercentOfNetWorth, s.label AS Percentile
FROM s, tot
"""

_DECILES_SQL = "WITH " + _ACCOUNT_CTE + """,
q AS (SELECT r.k, (SELECT NetWorth FROM srt WHERE rk = (r.k * m.m + 9) // 10) AS q FROM range(1, 10) r(k), m),
bands AS (SELECT r.band, (SELECT q.q FROM q WHERE q.k = r.band - 1) AS lo, (SELECT q.q FROM q WHERE q.k = r.band) AS hi
          FROM range(1, 11) r(band)),
s AS (SELECT bands.band, bands.lo, bands.hi, count(acc.NetWorth) AS c, sum(acc.NetWorth) AS v
      FROM bands LEFT JOIN acc ON {cond}
      GROUP BY bands.band, bands.lo, bands.hi)
SELECT s.band::INTEGER AS band, s.lo::DECIMAL(22,2) AS lower, s.hi::DECIMAL(22,2) AS upper,
       s.c::BIGINT AS NumberOfUsers, s.v::DECIMAL(32,2) AS TotalNetWorth, s.c::DOUBLE / tot.n AS PercentOfUsers,
       CASE WHEN tot.T <> 0 THEN s.v::DOUBLE / tot.T::DOUBLE END AS PercentOfNetWorth,
       CASE WHEN s.band = 1 THEN '10%' WHEN s.band = 10 THEN '90% - 100'
            ELSE '0.' || (s.band - 1) || ' to 0.' || s.band END AS Grouping
FROM s, tot
"""

CONCENTRATION_DECILES_SQL = _DECILES_SQL.format(cond="""(
      (bands.band = 1 AND acc.NetWorth <= bands.hi)
   OR (bands.band = 10 AND acc.NetWorth > bands.lo)
   OR (bands.band BETWEEN 2 AND 9 AND acc.NetWorth > bands.lo AND acc.NetWorth <= bands.hi))""")

CONCENTRATION_DECILES_OVERLAP_SQL = _DECILES_SQL.format(cond="""(
      (bands.band = 1 AND acc.NetWorth >= 0 AND acc.NetWorth <= bands.hi)
   OR (bands.band = 10 AND acc.NetWorth > bands.lo)
   OR (bands.band BETWEEN 2 AND 9 AND acc.NetWorth >= bands.lo AND acc.NetWorth <= bands.hi))""")

GROUP_VALUE_CONCENTRATION_SQL = "WITH " + """
t AS (SELECT o.steamid, sum(a.price) AS networth FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
acc AS (SELECT * FROM t WHERE steamid IN (SELECT steamid FROM player_summaries)),
g AS (SELECT m.groupid, sum(acc.networth) AS v FROM group_members m JOIN acc ON acc.steamid = m.steamid GROUP BY m.groupid),
s AS (SELECT count(*) AS n, count(v) AS m, sum(v) AS total FROM g),
r AS (SELECT v, row_number() OVER (ORDER BY v) AS i FROM g WHERE v IS NOT NULL),
b AS (SELECT p, (SELECT v FROM r WHERE i = ((100 - p) * m + 99) // 100) AS brk FROM s, (VALUES (1), (10)) x(p))
SELECT p AS top_percent, brk AS break_value, (SELECT count(*) FROM g WHERE v > brk) AS NumberOfGroups,
       (SELECT sum(v) FROM g WHERE v > brk) AS TotalNetWorth,
       (SELECT count(*) FROM g WHERE v > brk) / n::DOUBLE AS PercentOfGroups,
       (SELECT sum(v) FROM g WHERE v > brk)::DOUBLE / total::DOUBLE AS PercentOfNetWorth
FROM b, s
"""

VALUE_INEQUALITY_SQL = """
WITH t AS (SELECT o.steamid, sum(a.price) AS x FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
p AS (SELECT steamid, arg_max(coalesce(loccountrycode, '-'), dateretrieved) AS c FROM player_summaries GROUP BY steamid),
v AS (SELECT nullif(c, '-') AS c, x FROM t JOIN p USING (steamid) WHERE x IS NOT NULL),
i AS (SELECT 'all' AS scope, NULL AS c, x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS m FROM v
      UNION ALL SELECT 'country', c, x, row_number() OVER (PARTITION BY c ORDER BY x), count(*) OVER (PARTITION BY c) FROM v)
SELECT scope, c AS loccountrycode, count(*) AS players,
       CASE WHEN sum(x) <> 0 THEN sum((2 * i - m - 1) * x)::DOUBLE / (count(*) * sum(x))::DOUBLE END AS gini
FROM i GROUP BY scope, c
"""
