"""Stored votes for canonical names against a recount of the whole history."""

from dataclasses import replace

from kassenwerk.operators import staging

VOTES = "attribute string, id long, value string, n long, first_seen long"


def test_changes_by_hand(spark):
    before = [
        ("store_name", 1, "Alt", 2, 1),
        ("store_name", 1, "Neu", 1, 2),
        # A tie goes to the longer value, then to the one seen first.
        ("store_name", 2, "Lang", 1, 4),
        ("store_name", 2, "Ku", 1, 3),
        ("store_name", 3, "ab", 1, 6),
        ("store_name", 3, "AB", 1, 5),
    ]
    added = [("store_name", 1, "Neu", 2, 7), ("store_name", 3, "ab", 1, 8), ("product_name", 1, "Tee", 1, 9)]
    got = staging.name_changes(*[spark.createDataFrame(rows, VOTES) for rows in (before, added)])
    assert sorted(tuple(r) for r in got.collect()) == [
        ("product_name", 1, "Tee", 0, 1, False, True),
        ("store_name", 1, "Alt", 2, 0, True, False),
        ("store_name", 1, "Neu", 1, 2, False, True),
        ("store_name", 2, "Ku", 1, 0, False, False),
        ("store_name", 2, "Lang", 1, 0, True, True),
        ("store_name", 3, "AB", 1, 0, True, False),
        ("store_name", 3, "ab", 1, 1, False, True),
    ]
