"""Planted breaks, seasons, relistings and complaints in made-up rows are found; quiet rows give none."""

import datetime as dt
import itertools

from staylake.operators.groups import linked_groups
from staylake.plans.relistings import relisted_homes
from staylake.streaming.complaints import complaint_episodes


def months(n):
    return [f"{2010 + i // 12}-{i % 12 + 1:02d}" for i in range(n)]


def test_groups_of_long_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    star = [(1000, i) for i in range(1001, 1300)] * 2
    links = spark.createDataFrame([*chain, *star, (7000, 7000), (None, 3)], "a long, b long")
    found = {(r.node, r.root) for r in linked_groups(links.repartition(4)).collect()}
    assert found == {(i, 1) for i in range(1, 201)} | {(i, 1000) for i in range(1000, 1300)}
    assert linked_groups(links.where("a < 0")).count() == 0


def test_relisted_homes_differ_by_one_letter_at_most(spark):
    names = ["Sunny Loft", "sunny loft!", "Sunny Lofts", "Sunny Loftsy", "Studio 1", "Studio 2", "Studio 11", "Stvdio 1", "Cat", "Cart", "Chat",
             "", None, "!!", "Äpfel", "äpfel", "a", "b", "Big home", "Bag hame"]
    rows = [(i, 7, "Private room", n) for i, n in enumerate(names, 1)]
    rows += [(100, 8, "Private room", "Sunny Loft"), (101, 7, "Shared room", "Sunny Loft"), (102, None, "Private room", "Sunny Loft"),
             (50, 9, "Private room", "Same"), (50, 9, "Private room", "Same"), (51, 9, "Private room", "Same"), (51, 9, "Private room", "Other"),
             (52, 9, "Private room", "0ther"), (53, 9, "Private room", "Othor")]
    found = relisted_homes(spark.createDataFrame(rows, "id long, host_id long, room_type string, name string")).collect()
    groups = {g: [r.listing_id for r in rows] for g, rows in itertools.groupby(sorted(found, key=lambda r: (r.group_id, r.listing_id)), lambda r: r.group_id)}
    # Cart and Chat each differ from Cat by a letter; a and b are one letter each.
    assert groups == {1: [1, 2, 3, 4], 5: [5, 8], 9: [9, 10, 11], 15: [15, 16], 17: [17, 18], 50: [50, 51, 53]}
    assert all(r.group_size == len(groups[r.group_id]) for r in found)


def test_complaints_in_short_order_make_an_episode(spark):
    day = lambda n: dt.date(2022, 1, 1) + dt.timedelta(n)
    rows = [(1, day(0), 1), (1, day(7), 1), (1, day(14), 1), (1, day(22), 2), (2, day(3), 2), (2, day(3), 1), (3, day(1), 2)]
    found = complaint_episodes(spark.createDataFrame(rows, "listing_id long, review_date date, complaints long")).collect()
    assert {tuple(r) for r in found} == {(1, day(0), day(14), 3), (2, day(3), day(3), 3)}
