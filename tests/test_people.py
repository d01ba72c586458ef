"""People behind accounts and product recommendations, on made-up customers, orders and lines."""

import datetime as dt
import random

from gearwise.plans.identities import customer_identities
from gearwise.plans.recommendations import product_recommendations

T = dt.datetime
ACCOUNTS = "customer_id long, last_name string, email string, phone string"
ORDERS = "order_id long, customer_id long, order_date timestamp_ntz"


def identities(spark, accounts, orders=(), totals=()):
    found = customer_identities(spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(list(orders), ORDERS),
                                spark.createDataFrame(list(totals), "order_id long, net long"))
    return {r.person_id: r for r in found.collect()}


def test_accounts_are_tied_by_email_or_phone_and_name(spark):
    # Made up for the test.
    accounts = [(7, "Ito", " A@x.org\t", None), (3, "Ode", "a@X.org ", "(555) 01-2"), (9, "ode ", None, "555012"),
                (4, "Ode", "NULL", "NULL"), (5, "Ode", "null", ""), (6, "Fry", None, "555 012"), (8, None, "", "555012"),
                (8, None, "", "555012"), (2, "Null", " ", "555012"), (None, "Ode", "a@x.org", "555012")]
    orders = [(1, 7, T(2021, 1, 2)), (2, 9, T(2020, 5, 6)), (3, 7, T(2022, 1, 1)), (4, 99, T(2019, 1, 1))]
    found = identities(spark, accounts, orders, [(1, 10), (2, 5), (4, 1), (77, 3)])
    assert {k: r.account_ids for k, r in found.items()} == {3: [3, 7, 9], 2: [2], 4: [4], 5: [5], 6: [6], 8: [8]}
    assert (found[3].total_orders, found[3].lifetime_value) == (3, 15.0)
    assert (found[3].first_order_date, found[3].last_order_date) == (T(2020, 5, 6), T(2022, 1, 1))
    assert (found[8].total_orders, found[8].lifetime_value, found[8].first_order_date) == (0, 0.0, None)
    assert identities(spark, []) == {}


def test_people_match_a_search_of_all_pairs(spark):
    draw = random.Random(5)
    accounts = [(i, draw.choice("abc"), draw.choice([None, f"m{draw.randrange(60)}"]), draw.choice([None, str(draw.randrange(40))]))
                for i in range(70)]
    group = {row[0]: row[0] for row in accounts}
    for _ in accounts:
        for a, a_name, a_mail, a_phone in accounts:
            for b, b_name, b_mail, b_phone in accounts:
                if (a_mail and a_mail == b_mail) or (a_phone and (a_phone, a_name) == (b_phone, b_name)):
                    group[a] = group[b] = min(group[a], group[b])
    people = {root: sorted(a for a in group if group[a] == root) for root in set(group.values())}
    assert {k: r.account_ids for k, r in identities(spark, draw.sample(accounts, 70)).items()} == people


def recommend(spark, orders, items, products=range(1, 9), customers=range(1, 8), **options):
    found = product_recommendations(
        spark.createDataFrame([(c,) for c in customers], "customer_id long"),
        spark.createDataFrame([(p, f"p{p}") for p in products], "product_id long, product_name string"),
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, "order_id long, product_id long"),
        T(2024, 7, 1), **options)
    lists = {}
    for r in found.orderBy("customer_id", "recommendation_rank").collect():
        lists.setdefault(r.customer_id, []).append((r.recommendation_rank, r.product_id, r.score))
    return lists


def test_recommendations_are_new_ranked_and_complete(spark):
    day, late = T(2024, 1, 1), T(2024, 7, 1)
    orders = [(1, 1, day), (2, 4, day), (3, 5, day), (4, 6, late), (5, 99, day), (6, 7, day)]
    items = [(1, 1), (1, 2), (2, 1), (2, 1), (2, 77), (3, 1), (3, 2), (3, 3), (4, 8), (5, 8), *[(6, p) for p in range(1, 9)]]
    lists = recommend(spark, orders, items, top=3)
    assert set(lists) == {4, 5}  # 1 is shared, 6 bought too late, 99 is unknown and 7 has every product
    assert [p for _, p, _ in lists[4]][0] == 2 and not {p for _, p, _ in lists[5]} & {1, 2, 3}
    for ranked in lists.values():
        assert [rank for rank, _, _ in ranked] == [1, 2, 3]
        assert [s for *_, s in ranked] == sorted((s for *_, s in ranked), reverse=True)
    assert len(recommend(spark, orders, items)[5]) == 5
    assert recommend(spark, [], []) == {}


def test_recommendations_follow_what_is_bought_together(spark):
    """Products 7 and 8 sell together, 1 to 3 sell best: who bought 7 gets 8 first."""
    orders = [(i, 10 + i, T(2023, 1, 1)) for i in range(300)]
    items = [(i, p) for i in range(300) for p in ((7, 8) if i % 3 == 0 else (1, 2, 3))] + [(300, 7)]
    lists = recommend(spark, [*orders, (300, 5, T(2023, 1, 1))], items, customers=range(4, 400), top=2)
    assert [p for _, p, _ in lists[5]] == [8, 1]
