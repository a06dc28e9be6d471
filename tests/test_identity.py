"""Tests for duplicate account matching. All names and email addresses are fictional."""

import random
import string

import pytest

from martworks.models import identity
from martworks.models.identity import find_duplicate_accounts
from tests.helpers import (
    to_multiset,
    customer,
    day,
    max_fixed_shuffle_partitions,
    create_df,
    explain_plan,
    capture_stored_plans,
)

ACCOUNTS = [
    # Changed last name and opened the second account with the first account's email address.
    customer(1, "Mirela", "Stone", email="mirela@post.example", created=1),
    customer(2, "Mirela", "Fairweather", email="mf@inbox.example", created=200),
    # The same person, signing up days later with a misspelled name.
    customer(3, "MIRELA", "Fairwaether", email=None, created=203),
    # A different person who shares the household email address.
    customer(4, "Tobias", "Stone", email="mirela@post.example", created=2),
    # Same normalized email local part at two providers, with swapped names and accents written differently.
    customer(5, "Zoë", "D'Ambrø", email="zoe.d77@post.example", created=10),
    customer(
        6, "Dambro", "Zoe\u0308", email=" Zoe_D77+shop@INBOX.example", created=300
    ),
    # Same name, but no other matching evidence.
    customer(7, "Jan", "Novak", email="jan.novak@post.example", created=20),
    customer(8, "Jan", "Novak", email="jan.novak@inbox.example", created=120),
    # Placeholder values and missing names must not produce matches.
    customer(9, "Ann", "Lee", email="unknown@post.example", created=30),
    customer(10, "Ann", "Kim", email="unknown@post.example", created=30),
    customer(11, "NULL", "NULL", email="none", created=30),
    customer(12, "NULL", "NULL", email="none", created=30),
    customer(13, None, None, email="", created=30),
    customer(13, None, None, email="", created=30),
    customer(None, "Mirela", "Stone", email="mirela@post.example", created=1),
]
PROFILE_CHANGE_LOG = [
    (2, "Mirela Fairweather", "Mirela@post.example", "active", day(200), day(200)),
    (2, " Mirela  Fairweather ", "mf@inbox.example", "Inactive ", day(250), day(250)),
    (2, None, "none", None, day(260), day(260)),
]


def test_accounts_match_on_two_signals_and_share_merged_profile(spark):
    change_log_df = create_df(spark, "raw_customer_profile_history", PROFILE_CHANGE_LOG)
    duplicates_df = find_duplicate_accounts(
        create_df(spark, "raw_customers", ACCOUNTS), change_log_df
    )
    mirela_profile = ("Mirela Fairweather", "mf@inbox.example", "inactive", day(1))
    zoe_profile = ("Dambro Zoe\u0308", "zoe_d77+shop@inbox.example", "active", day(10))
    assert to_multiset(duplicates_df) == to_multiset(
        [
            (1, 1, 3, "address", *mirela_profile),
            (2, 1, 3, "address,signup", *mirela_profile),
            (3, 1, 3, "signup", *mirela_profile),
            (5, 5, 2, "mailbox", *zoe_profile),
            (6, 5, 2, "mailbox", *zoe_profile),
        ]
    )


def test_many_similar_accounts_resolve_to_one_person(spark, tiny_slices):
    accounts_df = create_df(
        spark,
        "raw_customers",
        [customer(customer_id, created=customer_id / 10) for customer_id in range(300)],
    )
    duplicates_df = find_duplicate_accounts(
        accounts_df, create_df(spark, "raw_customer_profile_history", [])
    )
    assert to_multiset(duplicates_df.select("person_id", "accounts")) == {(0, 300): 300}


def get_merged_person_ids(spark, accounts):
    empty_log_df = create_df(spark, "raw_customer_profile_history", [])
    duplicates_df = find_duplicate_accounts(
        create_df(spark, "raw_customers", accounts), empty_log_df
    )
    return dict(
        duplicates_df.where("customer_id != person_id")
        .select("customer_id", "person_id")
        .collect()
    )


def test_name_alone_does_not_match_and_typos_match_at_any_name_length(spark):
    accounts = [
        customer(n, "John", "Smith", email=f"user{n}@post.example", created=5 * n)
        for n in range(250)
    ]
    accounts += [
        customer(301, "Maria", "Lopez", created=1),
        customer(302, "Marja", "Lopez", created=500),
    ]
    for customer_id in (410, 490):
        long_name = f"{'lo' * 300}{customer_id}{'ng' * 300}"
        accounts.append(
            customer(
                customer_id,
                "Ada",
                long_name,
                email=f"ada7@{customer_id}.example",
                created=customer_id,
            )
        )
    assert get_merged_person_ids(spark, accounts) == {302: 301, 490: 410}


@pytest.mark.parametrize("size", [1_000, 20_000])
def test_finds_injected_duplicates_with_high_precision_and_recall(spark, size):
    rng = random.Random(size)
    first_names, last_names = (
        ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(80)]
        for _ in range(2)
    )
    accounts, expected = [], {}
    for customer_id in range(size):
        first = rng.choice(first_names)
        last = rng.choice(last_names)
        created = rng.uniform(0, 1400)
        accounts.append(
            customer(
                customer_id,
                first,
                last,
                email=f"{first}{customer_id}@post.example",
                created=created,
            )
        )
        if customer_id % 10 == 0:
            email, expected[size + customer_id] = (
                f"{first}{customer_id}@{rng.choice(['post', 'inbox'])}.example",
                customer_id,
            )
            accounts.append(
                customer(
                    size + customer_id,
                    first,
                    last[:-1],
                    email=email,
                    created=created + 90,
                )
            )
    actual = get_merged_person_ids(spark, accounts)
    true_positives = len(actual.items() & expected.items())
    assert (
        true_positives / len(actual) >= 0.97 and true_positives / len(expected) >= 0.97
    )


def test_matching_join_partitions_scale_with_row_count(spark, task_rows, monkeypatch):
    names = [first + last for first in "abcdefghij" for last in "klmno"]
    accounts = [
        customer(key, *names[key // 2], email=f"box{key // 2}@post.example")
        for key in range(100)
    ]
    plans = capture_stored_plans(monkeypatch, identity)
    change_log_df = create_df(spark, "raw_customer_profile_history", [])
    duplicates_df = find_duplicate_accounts(
        create_df(spark, "raw_customers", accounts), change_log_df
    )
    assert to_multiset(duplicates_df.select("customer_id", "person_id")) == to_multiset(
        (key, key - key % 2) for key in range(100)
    )
    for plan, key in [
        (plans[-1], "rule"),
        (plans[-1], "spelling"),
        (explain_plan(duplicates_df), "customer_id"),
    ]:
        assert max_fixed_shuffle_partitions(plan, key) * task_rows >= len(accounts)
