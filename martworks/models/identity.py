"""Entity resolution: identify accounts that belong to the same person."""

from __future__ import annotations

import unicodedata
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    trim,
    when,
    xxhash64,
)

from martworks.functions.columns import all_not_null, zero_fill
from martworks.functions.text import normalize_email, is_ascii
from martworks.operators.components import connected_components, build_star_edges
from martworks.operators.grouping import repartition_and_aggregate, compute_task_count
from martworks.operators.keys import distinct_keys
from martworks.operators.skew import lookup_join
from martworks.session import materialize

# Unicode blocks of accented Latin letters, plus stroked letters that NFD normalization does not decompose.
LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
STROKED_LETTERS = {"đ": "d", "ł": "l", "ø": "o"}

# Minimum length for fuzzy matching on first name alone. In shorter names, one edit can give another name (Ana, Ann).
SHORTEST_MISSPELT_ALONE = 6
# Placeholder values that the source uses for a missing name.
NO_NAMES = ("", "NULL", "NULL NULL")
LINK_COLUMNS = ("customer_id", "linked_to", "rule")


def build_identity_groups(profile_log: DataFrame) -> DataFrame:
    """Group customers transitively by shared email and return each with its group's minimum id and size."""
    emails = materialize(
        profile_log.select("customer_id", normalize_email("email").alias("address"))
    )
    edges = build_star_edges(emails, "customer_id", "address")
    groups = connected_components(edges, "customer_id", "linked_to").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        distinct_keys(profile_log, "customer_id")
        .join(groups, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def find_duplicate_accounts(
    raw_customers: DataFrame,
    profile_log: DataFrame,
    signup_gap: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return one row per likely duplicate account, with the matched rules in ``evidence`` and a merged profile.

    Name matching ignores case, accents and punctuation, and tolerates one typo.
    Neither a name nor an email is sufficient alone, since unrelated people share names and households share
    email addresses. The match rules are:

    * ``address``: at any time, the same email and either a similar full name or a similar first name;
    * ``mailbox``: at any time, a similar full name and the same email local part (containing a digit) on any domain;
    * ``signup``: created within ``signup_gap`` of each other, with similar full names that match no third account.
      Fewer names qualify as the customer base grows, so common names never chain accounts together.

    Each rule is an equality match on a derived key, which avoids pairwise comparison and handles any group size.
    Matches are transitive. The merged profile has the latest valid name, email and status and the earliest signup.
    """
    states = materialize(_normalize_account_states(raw_customers, profile_log))
    edges = materialize(
        _link_by_shared_email(states)
        .unionByName(_link_by_signup_time(states, signup_gap))
        .distinct()
    )
    clusters = connected_components(edges, "customer_id", "linked_to").toDF(
        "customer_id", "person_id", "accounts"
    )

    def latest_non_null(column: str) -> Column:
        sort_key = when(isnotnull(column), struct("seen_at", "customer_id", column))
        return F.max(sort_key)[column].alias(f"merged_{column}")

    merged_profiles = (
        lookup_join(
            states, clusters, "customer_id", "inner", tasks=_estimate_task_count(states)
        )
        .groupBy("person_id")
        .agg(
            latest_non_null("full_name"),
            latest_non_null("email"),
            latest_non_null("status"),
            F.min("created_at").alias("first_created_at"),
        )
    )
    evidence = (
        edges.select(
            explode(array("customer_id", "linked_to")).alias("customer_id"), "rule"
        )
        .groupBy("customer_id")
        .agg(array_join(sort_array(collect_set("rule")), ",").alias("evidence"))
    )
    matched = lookup_join(clusters, merged_profiles, "person_id", "inner").join(
        evidence, "customer_id"
    )
    return matched.select(*clusters.columns, "evidence", *merged_profiles.columns[1:])


def _normalize_account_states(
    raw_customers: DataFrame, profile_log: DataFrame
) -> DataFrame:
    """Union signups with the profile change log, normalize the fields and tokenize names for matching."""
    signups = raw_customers.withColumns(
        {
            "full_name": concat_ws(" ", "first_name", "last_name"),
            "seen_at": col("created_at"),
        }
    ).withColumn("is_signup", lit(True))
    states = signups.unionByName(
        profile_log.withColumnRenamed("updated_at", "seen_at"), allowMissingColumns=True
    )
    full_name = col("full_name")
    return (
        states.where(all_not_null("customer_id"))
        .withColumn("full_name", trim(regexp_replace(full_name, r"\s+", " ")))
        .withColumn("full_name", when(~full_name.isin(*NO_NAMES), full_name))
        .select(
            "customer_id",
            "created_at",
            "seen_at",
            "is_signup",
            full_name,
            array_remove(split(_normalize_text(full_name), " "), "").alias("words"),
            normalize_email("email").alias("email"),
            nullif(lower(trim("status")), lit("")).alias("status"),
        )
    )


def _link_by_shared_email(states: DataFrame) -> DataFrame:
    """Link accounts sharing an email or local part: match exact names first, then fuzzy match one account per name."""
    local_part = regexp_replace(substring_index("email", "@", 1), r"\+.*|[._-]", "")
    address_rules = [
        struct(lit("address"), col("email"), name)
        for name in (get("words", 0), _sorted_name_key())
    ]
    mailbox_rule = struct(
        lit("mailbox"), when(local_part.rlike(r"\d"), local_part), _sorted_name_key()
    )
    rules = [
        rule.cast("struct<rule:string,shared:string,name:string>")
        for rule in (*address_rules, mailbox_rule)
    ]
    blocking_key = ["rule", "shared"]

    def build_match_keys(rows: DataFrame) -> DataFrame:
        return (
            rows.select("customer_id", inline(array(*rules)))
            .where(all_not_null("shared", "name"))
            .distinct()
        )

    def select_representatives(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*blocking_key, "name").agg(
            F.min("customer_id").alias("customer_id")
        )

    def find_shared_emails(rows: DataFrame) -> DataFrame:
        is_shared = F.min("customer_id") < F.max("customer_id")
        return (
            select_representatives(rows)
            .groupBy(*blocking_key)
            .agg(is_shared.alias("is_shared"))
            .where("is_shared")
        )

    match_keys = materialize(
        repartition_and_aggregate(
            states, "customer_id", build_match_keys, len(rules) * states.count()
        )
    )
    exact_edges = build_star_edges(match_keys, "customer_id", [*blocking_key, "name"])

    # After exact matching, most emails map to one account. Generate name variants only for the rest.
    shared_emails = materialize(
        repartition_and_aggregate(match_keys, blocking_key, find_shared_emails)
    )
    candidates = lookup_join(
        match_keys,
        shared_emails,
        blocking_key,
        "left_semi",
        tasks=_estimate_task_count(match_keys),
    )
    representatives = repartition_and_aggregate(
        candidates, [*blocking_key, "name"], select_representatives, like=match_keys
    )
    fuzzy_edges = build_star_edges(
        _add_name_variant_hashes(materialize(representatives)),
        "customer_id",
        [*blocking_key, "spelling"],
    )
    return exact_edges.select(*LINK_COLUMNS).union(fuzzy_edges.select(*LINK_COLUMNS))


def _link_by_signup_time(states: DataFrame, max_gap: timedelta) -> DataFrame:
    """Link pairs of accounts created within ``max_gap`` whose names match each other and no other account."""
    signups = states.where("is_signup").select(
        "customer_id", "created_at", _sorted_name_key().alias("name")
    )
    signups = signups.where(all_not_null("name"))
    customer_id = col("customer_id")

    def build_name_variants(rows: DataFrame) -> DataFrame:
        return (
            _add_name_variant_hashes(rows)
            .groupBy("spelling", customer_id)
            .agg(F.min("created_at").alias("created_at"))
        )

    def find_shared_variants(rows: DataFrame) -> DataFrame:
        account_stats = struct(
            count("*").alias("accounts"),
            F.min(customer_id).alias("low"),
            F.max(customer_id).alias("high"),
        )
        return (
            rows.groupBy("spelling")
            .agg(account_stats.alias("bearers"))
            .where("bearers.accounts > 1")
        )

    def find_candidate_pairs(rows: DataFrame) -> DataFrame:
        unambiguous_match = when(F.min("bearers") == F.max("bearers"), F.min("bearers"))
        return rows.groupBy(customer_id).agg(
            unambiguous_match.alias("pair"), F.min("created_at").alias("opened")
        )

    max_variant_count = signups.agg(zero_fill(F.sum(F.length("name") + 1))).first()[0]
    variants = materialize(
        repartition_and_aggregate(
            signups, "customer_id", build_name_variants, max_variant_count
        )
    )
    shared_variants = materialize(
        repartition_and_aggregate(variants, "spelling", find_shared_variants)
    )
    matched_variants = lookup_join(
        variants,
        shared_variants,
        "spelling",
        "inner",
        tasks=_estimate_task_count(variants),
    )
    candidates = repartition_and_aggregate(
        matched_variants, "customer_id", find_candidate_pairs, like=variants
    )
    is_within_gap = (count("opened") == 2) & (
        F.max("opened") - F.min("opened") <= max_gap
    )
    pairs = (
        candidates.where("pair.accounts = 2")
        .groupBy("pair")
        .agg(is_within_gap.alias("is_close"))
        .where("is_close")
    )
    return pairs.select("pair.high", "pair.low", lit("signup")).toDF(*LINK_COLUMNS)


def _estimate_task_count(materialized_df: DataFrame) -> int:
    return compute_task_count(materialized_df.sparkSession, materialized_df.count())


def _sorted_name_key() -> Column:
    """Sort the tokens of a multi-word name so that swapped first and last names produce the same key."""
    return when(size("words") > 1, array_join(sort_array("words"), " "))


def _add_name_variant_hashes(rows: DataFrame) -> DataFrame:
    """Explode ``name`` into hashes of itself and its single-character deletions. Names one typo apart share a hash."""
    length = F.length("name")
    start_pos = when(
        col("name").contains(" ") | (length >= SHORTEST_MISSPELT_ALONE), 1
    ).otherwise(length + 1)
    exploded = rows.withColumn("at", explode(sequence(start_pos, length + 1)))
    return exploded.withColumn(
        "spelling", xxhash64(overlay("name", lit(""), "at", 1))
    ).drop("name", "at")


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and strip accents and punctuation, preserving non-Latin letters."""
    base_letters = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for block in LATIN_BLOCKS
        for code in block
    }
    replacements = {
        letter: base
        for letter, base in base_letters.items()
        if letter.islower() and base != letter
    } | STROKED_LETTERS
    normalized = when(is_ascii(text), lower(text)).otherwise(
        translate(lower(text), "".join(replacements), "".join(replacements.values()))
    )
    return regexp_replace(normalized, r"[\u0300-\u036f]|[^\p{L}\p{M}\p{N} ]", "")
