"""Declared schemas of the raw and derived tables.

Types are declared rather than inferred: ids are 64-bit (17- and 18-digit ids collide as
doubles), money is ``decimal(12,2)`` so sums do not depend on the order of addition, and
crawl times are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, STR, DBL, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_TABLES: dict[str, T.StructType] = {
    "apps": _schema(
        ("appid", LONG), ("title", STR), ("type", STR), ("price", MONEY), ("release_date", TS),
        ("rating", INT), ("required_age", INT), ("is_multiplayer", INT),
    ),
    "app_genres": _schema(("appid", LONG), ("genre", STR)),
    "app_developers": _schema(("appid", LONG), ("developer", STR)),
    "app_publishers": _schema(("appid", LONG), ("publisher", STR)),
    "achievement_percentages": _schema(("appid", LONG), ("name", STR), ("percentage", DBL)),
    "owned_games": _schema(
        ("steamid", LONG), ("appid", LONG), ("playtime_2weeks", LONG), ("playtime_forever", LONG),
        ("dateretrieved", TS),
    ),
    "player_summaries": _schema(
        ("steamid", LONG), ("personaname", STR), ("profileurl", STR), ("avatar", STR),
        ("avatarmedium", STR), ("avatarfull", STR), ("personastate", INT),
        ("communityvisibilitystate", INT), ("profilestate", INT), ("lastlogoff", TS),
        ("commentpermission", INT), ("realname", STR), ("primaryclanid", LONG), ("timecreated", TS),
        ("gameid", LONG), ("gameserverip", STR), ("gameextrainfo", STR), ("cityid", LONG),
        ("loccountrycode", STR), ("locstatecode", STR), ("loccityid", LONG), ("dateretrieved", TS),
    ),
    "group_members": _schema(("steamid", LONG), ("groupid", LONG), ("dateretrieved", TS)),
    "friends": _schema(
        ("steamid_a", LONG), ("steamid_b", LONG), ("relationship", STR), ("friend_since", TS),
        ("dateretrieved", TS), ("lcctag", STR),
    ),
    "dump_lines": _schema(("file", STR), ("line_no", LONG), ("line", STR)),
    "full_dump_lines": _schema(("file", STR), ("line_no", LONG), ("line", STR)),
}

# Dump tables: the name used in ``INSERT INTO `X` `` and the typed table each becomes, with
# its columns in dump order.
DUMP_TABLES: dict[str, str] = {
    "Games": "owned_games",
    "Groups": "group_members",
    "Friends": "friends",
    "App_ID_Info": "apps",
    "Player_Summaries": "player_summaries",
    "Games_Genres": "app_genres",
    "Games_Developers": "app_developers",
    "Games_Publishers": "app_publishers",
    "Achievement_Percentages": "achievement_percentages",
}
# How many fields a tuple of each table has; others, and tuples of other tables, are set aside.
DUMP_FIELD_COUNTS: dict[str, int] = {name: len(RAW_TABLES[table].fields) for name, table in DUMP_TABLES.items()}

# Derived tables written by the jobs, with their file format.
ACCOUNT = _schema(
    ("steamid", LONG), ("timecreated", T.DateType()), ("NumberOfGamesOwned", LONG),
    ("NetWorth", T.DecimalType(22, 2)), ("TotalPlayTime", LONG),
)
LIBRARY_VALUE = _schema(("steamid", LONG), ("NumberOfGames", LONG), ("NetWorth", T.DecimalType(22, 2)))
GROUP_STATS = _schema(
    ("groupid", LONG), ("NumberOfMembers", LONG), ("AverageMemberNetWorth", DBL),
    ("NetWorthOfGroup", T.DecimalType(32, 2)), ("AverageNumberOfGames", DBL),
    ("TotalNumberOfGames", LONG), ("AverageTotalPlayTime", DBL), ("TotalPlayTime", LONG),
)
USER_GROUPS = _schema(
    ("steamid", LONG), ("NumberOfGroups", LONG), ("NumberOfGamesOwned", LONG),
    ("TotalPlayTime", LONG), ("NetWorth", T.DecimalType(22, 2)),
)
