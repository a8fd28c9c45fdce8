"""Jobs on guests, host accounts, free nights and review history, on small inputs worked out by hand."""

import datetime as dt
import random
import unicodedata

import pytest

from snapmart.operators.groups import linked_groups
from snapmart.plans.calendar import unbookable_nights
from snapmart.plans.guests import anonymous_reviews, competing_listings, mask_names
from snapmart.plans.hosts import linked_host_accounts
from snapmart.plans.review_history import check_restorable, restore_snapshot, runs_of_snapshots

SNAPSHOT = dt.date(2025, 1, 1)


def nights(spark, listing, free, minimums):
    """Calendar days from the snapshot on; `free` has one letter a night, t, f, ? (unknown) or a blank (no row)."""
    rows = [
        (listing, SNAPSHOT, SNAPSHOT + dt.timedelta(i), {"t": True, "f": False}.get(a), m)
        for i, (a, m) in enumerate(zip(free, minimums)) if a != " "
    ]
    return spark.createDataFrame(rows, "listing_id long, snapshot_date date, calendar_date date, is_available boolean, minimum_nights long")


@pytest.mark.parametrize("free,minimums,expected", [
    ("ftttf", [1, 3, 2, 5, 1], (3, 0, 0)),
    ("ftttf", [1, 4, 2, 5, 1], (3, 1, 1)),
    ("ftttf", [1, 4, 4, 4, 1], (3, 3, 3)),
    ("fttt", [1, 9, 9, 9], (3, 0, 0)),  # nobody knows when the last run ends
    ("tt?tt tf", [3, 3, 1, None, 9, 1, 2, 1], (5, 3, 2)),
    ("ff", [1, 1], (0, 0, 0)),
])
def test_unbookable_nights(spark, free, minimums, expected):
    row = unbookable_nights(nights(spark, 1, free, minimums)).first()
    assert (row.free_nights, row.unbookable_nights, row.longest_unbookable) == expected


def test_frequent_guests_change_no_competitor(spark):
    rng = random.Random(5)
    rows = [(listing, guest) for listing in range(60) for guest in range(4) if rng.random() < 0.6]
    rows += [(rng.randrange(60), rng.randrange(4, 60)) for _ in range(150)] + [(7, None), (None, 1), (100, 999)]
    reviews = spark.createDataFrame(rows, "listing_id long, reviewer_id long").repartition(3)
    guests: dict = {}
    for listing, guest in rows:
        if listing is not None and guest is not None:
            guests.setdefault(listing, set()).add(guest)
    expected = []
    for a, own in guests.items():
        shared = [(len(own & other), b, len(other)) for b, other in guests.items() if b != a and own & other]
        best = sorted((-round(n / (len(own) * size) ** 0.5, 6), -n, b) for n, b, size in shared)[:10]
        expected += [(a, i + 1, b, -n, -s) for i, (s, n, b) in enumerate(best)]
    for limit in (0, 3, 20, 1000):
        assert sorted(map(tuple, competing_listings(reviews, frequent_guest=limit).collect())) == sorted(expected)


def test_groups_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 530)] + [(3, 520)]
    cycle = [(200, 205), (205, 203), (203, 200), (200, 205), (205, 200), (200, 200)]
    links = spark.createDataFrame([*chain, *star, *cycle, (9, 9), (None, 4)], "a long, b long")
    got = {r.node: r.first for r in linked_groups(links.repartition(4)).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 3 for i in (3, *range(500, 530))} | {i: 200 for i in (200, 203, 205)}
    assert got == expected
    assert linked_groups(links.limit(0)).isEmpty()


def test_hosts_linked_by_licences(spark):
    # Made-up licence numbers.
    rows = [
        ("1", "11", "hut-12 345", "2025-01-01"), ("2", "12", "HUT-12345", "2025-03-01"), ("3", "12", "AB 99999", "2025-01-01"),
        ("4", "13", "ab99999", "2025-03-01"), ("4", "13", "ab99999", "2025-03-01"), ("5", "14", "Exempt", "2025-03-01"),
        ("6", "15", "Exempt", "2025-01-01"), ("7", "16", "1234", "2025-03-01"), ("8", None, "HUT-12345", "2025-03-01"),
    ]
    raw = spark.createDataFrame([(a, b, c, f"listings/dt={d}/x.csv.gz") for a, b, c, d in rows], "id string, host_id string, license string, _source_file string")
    assert sorted(map(tuple, linked_host_accounts(raw).collect())) == [
        (11, 11, 3, 2), (12, 11, 3, 2), (13, 11, 3, 2), (14, 14, 1, 1), (15, 15, 1, 0), (16, 16, 1, 1),
    ]


def test_names_are_masked_as_whole_words():
    assert mask_names("ANA was kind, Liam too", ["Ana & Li"]) == "[name] was kind, Liam too"
    decomposed = unicodedata.normalize("NFD", "José")
    assert mask_names(f"{decomposed}!  Jose\n<br/>JOSÉ2", ["José", None]) == "[name]!  Jose\n<br/>[name]2"
    assert mask_names("", ["Ana"]) == "" and mask_names(None, ["Ana"]) is None and mask_names("Ana", []) == "Ana"


def review(listing, review_id, guest, name, text, snapshot, row=1):
    """A made-up review record with its lineage."""
    return (listing, review_id, "2024-12-01", guest, name, text, f"reviews/dt={snapshot}/r.csv.gz" if snapshot else "r.csv.gz", row, None)


RAW_REVIEWS = (
    "listing_id string, id string, date string, reviewer_id string, reviewer_name string, comments string, "
    "_source_file string, _file_row long, _loaded_at timestamp_ntz"
)


def test_published_reviews_name_nobody(spark):
    big = "9007199254740993"  # not exact as a floating-point number
    raw = spark.createDataFrame([
        review("1", "10", big, "Eva", "Eva and Tom, thanks", "2025-01-01"), review("1", "10", big, "Eva", "edited", "2025-02-01"),
        review("1", "11", "9007199254740992", "Max", None, "2025-01-01", 2), review("2", "12", big, "Eva", "Tom is no host here", "2025-01-01", 3),
        review("3", "13", None, None, "no listing row", "2025-01-01", 4),
    ], RAW_REVIEWS)
    listings = spark.createDataFrame([("1", "Tom"), ("1", "Thomas"), ("2", None)], "id string, host_name string")
    runs = [{r.review_id: r for r in anonymous_reviews(raw, listings, key).collect()} for key in (b"a", b"a", b"b", None)]
    first = runs[0]
    assert {i: r.comments for i, r in first.items()} == {
        10: "[name] and [name], thanks", 11: None, 12: "Tom is no host here", 13: "no listing row",
    }
    assert first[10].guest == first[12].guest != first[11].guest and first[13].guest is None
    assert runs[1] == first
    assert len({r[10].guest for r in runs}) == 3


def test_review_history_restores_every_snapshot(spark):
    days = ["2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01"]
    kept = [review("1", "10", "5", "Eva", "good", d) for d in (days[0], days[1], days[3])]
    other = [review("1", "11", "5", None, "old", days[1]), review("1", "11", "5", "old", None, days[2]), review("1", "11", "5", None, "old", days[1], 2)]
    undated = [review("1", "10", "5", "Eva", "good", None)]
    raw = spark.createDataFrame([*kept, *other, *undated], RAW_REVIEWS)
    history = runs_of_snapshots(raw).cache()
    a, b, c, d = map(dt.date.fromisoformat, days)
    assert sorted(((r.id, r.comments, r.first_snapshot, r.last_snapshot) for r in history.collect()), key=str) == sorted([
        ("10", "good", a, b), ("10", "good", d, d), ("10", "good", None, None), ("11", "old", b, b), ("11", None, c, c),
    ], key=str)
    assert restore_snapshot(history, b).count() == 2
    check_restorable(raw, history)
    with pytest.raises(ValueError, match="2025-03-01"):
        check_restorable(raw, history.where("comments IS NOT NULL"))
    assert runs_of_snapshots(raw.limit(0)).isEmpty()
