"""Friend communities, membership lists and group overlaps against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from spendscope.operators import friends, groups
from spendscope.plans import queries as q
from spendscope.sources.tables import read_table
from tests.conftest import data_dir, rows_of


def friendship_pairs(rows):
    return {
        (min(a, b), max(a, b))
        for a, b, rel in rows
        if rel == "friend" and a is not None and b is not None and a != b
    }


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    return {node: (min(ms), len(ms)) for ms in members.values() for node in ms}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    raw = rows_of(read_table(spark, data_dir(folder), "friends").select("steamid_a", "steamid_b", "relationship"))
    expected = union_find_components(friendship_pairs(raw))
    got = {r.steamid: (r.component, r.size) for r in q.friend_components(spark, data_dir(folder)).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # made-up friendships: a 200-node path with shuffled ids, plus a separate triangle
    import random

    ids = list(range(1000, 1200))
    random.Random(3).shuffle(ids)
    rows = [(ids[i], ids[i + 1], "friend") for i in range(len(ids) - 1)] + [(5, 6, "friend"), (6, 7, "friend"), (7, 5, "friend")]
    df = spark.createDataFrame(rows, "steamid_a long, steamid_b long, relationship string")
    got = {r.steamid: (r.component, r.size) for r in friends.friend_components(df).collect()}
    assert got == union_find_components(friendship_pairs(rows))


def test_friend_count_law(spark):
    counts = q.friend_counts(spark, data_dir("odd"))
    raw = rows_of(read_table(spark, data_dir("odd"), "friends").select("steamid_a", "steamid_b", "relationship"))
    assert sum(r.friends for r in counts.collect()) == 2 * len(friendship_pairs(raw))


def _accounts_and_members(spark, folder):
    accounts = {r.steamid for r in q.account_table(spark, data_dir(folder)).select("steamid").collect()}
    members = rows_of(read_table(spark, data_dir(folder), "group_members").select("steamid", "groupid"))
    return accounts, [(s, g) for s, g in members if s in accounts]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_membership_lists(spark, folder):
    _, joined = _accounts_and_members(spark, folder)
    by_group, by_player = defaultdict(list), defaultdict(list)
    for s, g in joined:
        by_group[g].append(s)
        by_player[s].append(g)
    got_groups = {r.groupid: (r.Members, r.NumberOfMembers) for r in q.groups_players(spark, data_dir(folder)).collect()}
    got_players = {r.steamid: (r.groups, r.NumberOfGroups) for r in q.players_groups(spark, data_dir(folder)).collect()}
    assert got_groups == {g: (sorted(ms), len(ms)) for g, ms in by_group.items()}
    assert got_players == {s: (sorted(gs), len(gs)) for s, gs in by_player.items()}
    # law: exploding either list gives the same bag of (group, player) pairs
    bag_a = Counter((g, s) for g, (ms, _) in got_groups.items() for s in ms)
    bag_b = Counter((g, s) for s, (gs, _) in got_players.items() for g in gs)
    assert bag_a == bag_b


def brute_force_overlaps(members, limit=30):
    sets = defaultdict(set)
    for s, g in members:
        sets[s].add(g)
    shared = Counter()
    for gs in sets.values():
        for a, b in combinations(sorted(gs), 2):
            shared[(a, b)] += 1
    top = sorted(shared.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:limit]
    return [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(top)]


@pytest.mark.parametrize("seeds", [2, 4, 64])
def test_overlap_search_is_exact_from_any_seed_count(spark, seeds):
    members_df = read_table(spark, data_dir("odd"), "group_members")
    expected = brute_force_overlaps(rows_of(members_df.select("steamid", "groupid")))
    got = sorted(rows_of(groups.group_overlap_top_pairs(members_df, seed_groups=seeds)))
    assert got == expected


def test_overlap_with_a_group_held_by_everyone(spark):
    # made-up memberships: group 1 holds every player, groups 2..40 hold small slices
    rows = [(p, 1) for p in range(300)] + [(p, 2 + p % 39) for p in range(300)] + [(p, 2 + (p * 7) % 39) for p in range(0, 300, 3)]
    df = spark.createDataFrame([(s, g, None) for s, g in rows], "steamid long, groupid long, dateretrieved timestamp_ntz")
    assert sorted(rows_of(groups.group_overlap_top_pairs(df, seed_groups=2))) == brute_force_overlaps(rows)


def test_community_value_matches_python(spark):
    folder = data_dir("odd")
    raw = rows_of(read_table(spark, folder, "friends").select("steamid_a", "steamid_b", "relationship"))
    comps = union_find_components(friendship_pairs(raw))
    value = {r.steamid: r.NetWorth for r in q.account_table(spark, folder).collect()}
    expected = defaultdict(lambda: [0, 0, None, 0])
    for node, (label, size) in comps.items():
        row = expected[label]
        row[0] = size
        if node in value:
            row[1] += 1
            if value[node] is not None:
                row[2] = (row[2] or 0) + value[node]
                row[3] += 1
    got = {r.component: r for r in q.friend_community_value(spark, folder).collect()}
    assert set(got) == set(expected)
    for label, (size, with_account, total, valued) in expected.items():
        r = got[label]
        assert (r.size, r.members_with_account, r.total_networth) == (size, with_account, total)
        assert r.mean_networth == (pytest.approx(float(total) / valued) if valued else None)


def test_chunked_member_lists_concatenate_to_the_full_list(spark):
    folder = data_dir("sf0.01")
    accounts = q.account_table(spark, folder)
    members = read_table(spark, folder, "group_members")
    full = {r.groupid: (r.Members, r.NumberOfMembers) for r in groups.groups_players(accounts, members).collect()}
    chunks = defaultdict(list)
    for r in groups.groups_players_chunked(accounts, members, chunk_size=7).collect():
        assert len(r.Members) <= 7
        chunks[r.groupid].append((r.chunk_no, r.Members, r.NumberOfMembers))
    assert set(chunks) == set(full)
    for g, parts in chunks.items():
        parts.sort()
        assert [p[0] for p in parts] == list(range(1, len(parts) + 1))
        assert [x for p in parts for x in p[1]] == full[g][0]
        assert all(p[2] == full[g][1] for p in parts)
