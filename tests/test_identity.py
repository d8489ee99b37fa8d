"""Identity resolution against a plain union-find. All customers are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from churnlake.plans.identity import resolve_customers
from tests.builders import CUSTOMER_SCHEMA


def plain_groups(nodes, links):
    leader = {x: x for x in nodes}

    def find(x):
        while leader[x] != x:
            x = leader[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        leader[max(a, b)] = min(a, b)
    return {x: find(x) for x in nodes}


def test_customers_chain_over_files_and_addresses(spark):
    # (e-mail, file, line, delivery); keys follow file, delivery and line.
    given = [
        ("a@example.com", "f1", 2, 1), ("b@example.com", "f1", 3, 1), ("n/a", "f1", 4, 1), (None, "f1", 5, 1),
        ("A@Example.com ", "f1", 2, 5), ("c@example.com", "f1", 3, 5),  # the file came again, with one address mended
        ("c@example.com", "f2", 2, 2), ("n/a", "f2", 3, 2), (None, "f2", 4, 2), ("d@example.com", "f2", 5, 2),
    ] + [("all@example.com", "f3", line, 3) for line in range(2, 300)]
    rows = [(mail, "1 Elm St", "Red", 1.0, 1.0, 1.0, 1.0, 1.0, file, line, delivery) for mail, file, line, delivery in given]
    found = {r.customer_id: r for r in resolve_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).collect()}
    keys = {key: x for key, x in enumerate(sorted(given, key=lambda x: (x[1], x[3], x[2])), 1)}
    links = [
        (a, b) for a, x in keys.items() for b, y in keys.items()
        if a < b and (x[1:3] == y[1:3] or (x[0] and y[0] and "@" in x[0] and x[0].strip().lower() == y[0].strip().lower()))
    ]
    expected = plain_groups(keys, links)
    sizes = Counter(expected.values())
    assert {k: (r.resolved_customer_id, r.customer_rows) for k, r in found.items()} == {k: (v, sizes[v]) for k, v in expected.items()}
    assert sizes.most_common(1)[0][1] == 298
