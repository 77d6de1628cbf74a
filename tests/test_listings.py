"""Product groups against a plain union of linked products.  All reviews are made up."""

import random

from larder import schemas
from larder.operators.components import connected_components
from larder.plans.listings import product_listing_groups


def plain_groups(nodes, links):
    group = {n: {n} for n in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: (min(g), len(g)) for n, g in group.items()}


def test_components_of_random_links_and_a_long_chain(spark):
    pick = random.Random(3)
    links = [(f"n{pick.randrange(400)}", f"n{pick.randrange(400)}") for _ in range(220)] + [(f"c{i}", f"c{i + 1}") for i in range(1, 90)] + [("hub", f"h{i}") for i in range(300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*links, (None, "n1")], "a string, b string")).collect()}
    nodes = {n for link in links for n in link}
    assert got == {n: first for n, (first, _) in plain_groups(nodes, links).items() if n != first}


def test_groups_of_listings(spark):
    review = lambda n, user="A1", text="same text", summary="s", time="1": (user, text, summary, time, n)
    under = {
        "P1": [review(1)], "P2": [review(1), review(2, text="chain")], "P3": [review(2, text="chain"), review(2, text="chain")],
        # Nearly equal reviews, and some without a user or a text, link nothing.
        "P4": [review(1, summary="S")], "P5": [review(1, summary=None)], "P6": [review(1, user=None)], "P7": [review(1, user=None)],
        "P8": [review(1, text="N/A")], "P9": [review(1, text="N/A")], "Q1": [review(1, summary=None)], "Q2": [review(1, time=None)], "Q3": [review(1, summary=None, time=None)],
        # A very common review.
        **{f"R{i}": [review(3, user="A9")] for i in range(50)},
    }
    rows = [{"line_no": 0, "review_id": "0", "product_id": p, "user_id": u, "text": t, "summary": s, "time": time, "score": str(n), "profile_name": str(i)}
            for p, own in under.items() for i, (u, t, s, time, n) in enumerate(own)]
    frame = spark.createDataFrame([tuple(r.get(f) for f in schemas.REVIEWS_RAW.fieldNames()) for r in rows], schemas.REVIEWS_RAW)
    present = {p: {r for r in own if r[0] and r[1] != "N/A"} for p, own in under.items()}
    links = [(a, b) for a in under for b in under if a < b and present[a] & present[b]]
    assert {r.product_id: (r.group_id, r.products) for r in product_listing_groups(frame).collect()} == plain_groups(under, links)
    assert product_listing_groups(frame.limit(0)).count() == 0
