from partmend.operators.linkage import numbered_users, shared_device_users, user_device_pairs, user_hubs
from partmend.sources.tables import read_table
from partmend.workspace import new_dir, written
from tests.conftest import tables
from tests.helpers import final_plan, reading, readings_df, small_partitions_split


def brute_force_groups(pairs):
    """Union-find over (user, device) pairs: user -> (smallest user, group size)."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = {}
    for user, device in pairs:
        find(user)
        if device in by_device:
            a, b = find(user), find(by_device[device])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_device[device] = user
    groups = {}
    for user in parent:
        groups.setdefault(find(user), []).append(user)
    return {u: (min(members), len(members)) for members in groups.values() for u in members}


def _normal(name):
    return name.strip().lower() if name is not None else None


def test_chain_and_case_insensitive_users(spark):
    rows = [
        reading(user_name="A@x", device_id="d1"),
        reading(user_name=" b@x ", device_id="d1"),
        reading(user_name="B@X", device_id="d2"),
        reading(user_name="c@x", device_id="d2"),
        reading(user_name="e@x", device_id="d3"),
        reading(user_name="f@x", device_id=None),
        reading(user_name=None, device_id="d3"),
    ]
    out = {r["user"]: (r["group_id"], r["group_size"]) for r in shared_device_users(readings_df(spark, rows)).collect()}
    assert out == {"a@x": ("a@x", 3), "b@x": ("a@x", 3), "c@x": ("a@x", 3), "e@x": ("e@x", 1)}


def test_matches_union_find_on_sample(spark):
    df = read_table(spark, tables(), "readings")
    pairs = [
        (_normal(r["user_name"]), r["device_id"])
        for r in df.select("user_name", "device_id").collect()
        if r["user_name"] is not None and r["device_id"] is not None
    ]
    expected = brute_force_groups(pairs)
    got = {r["user"]: (r["group_id"], r["group_size"]) for r in shared_device_users(df).collect()}
    assert got == expected


def test_join_with_device_hubs_splits_a_hot_device(spark):
    rows = [reading(device_id="hot" if i % 10 else f"d{i}", user_name=f"user-{i}@realm") for i in range(8000)]
    pairs = written(user_device_pairs(readings_df(spark, rows)).repartition(8), new_dir(spark, "pairs"))
    with small_partitions_split(spark):
        hubs = user_hubs(pairs)
        assert "skew=true" in final_plan(hubs)
        assert hubs.count() == 8000


def test_numbers_follow_names_and_are_aggregated_without_sorting(spark):
    rows = [reading(device_id=f"d{i % 7}", user_name=f"{name}{i}") for i in range(60) for name in ("a", "é", "\U0001f600", "_")]
    users = numbered_users(user_device_pairs(readings_df(spark, rows)).repartition(5))
    by_number = [row.name for row in users.orderBy("user").collect()]
    assert by_number == sorted({row[3] for row in rows}, key=str.encode) and users.select("user").distinct().count() == 240
    assert "SortAggregate" not in final_plan(users.groupBy("name").min("user"))


def test_many_users_are_not_broadcast(spark, monkeypatch):
    rows = [reading(device_id=f"d{i // 3}", user_name=f"user-{i % 50}") for i in range(90)]
    expected = brute_force_groups([(row[3], row[1]) for row in rows])
    monkeypatch.setattr("partmend.workspace.BROADCAST_ROWS", 0)
    groups = shared_device_users(readings_df(spark, rows))
    assert "Broadcast" not in final_plan(groups)
    assert {r["user"]: (r["group_id"], r["group_size"]) for r in groups.collect()} == expected
