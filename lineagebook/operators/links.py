"""Successor links: typing the extracts, reconciling both directions of a stated link, and the
edge rules that reduce stated links to a succession graph with in- and out-degree at most one.

The rules do not commute: degrees are counted after the status, date, type and reason rules,
the in-degree after splits are gone, and self-links are dropped only after both counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.functions.columns import contains_any, day_first_date, has_word
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import ORD

LINK_COLUMNS = ("urn", "link_urn", "link_type", "predecessor_link_type")

REGISTER_COLUMNS = (
    "establishment_name", "open_date", "close_date", "reason_establishment_closed",
    "reason_establishment_opened", "establishment_status", "establishment_type_group",
    "phase_of_education", "type_of_establishment_name", "establishment_status_code",
    "statutory_low_age", "statutory_high_age",
)


def conform_links(links: DataFrame) -> DataFrame:
    """Type the links extract: identifiers as long, the ``d-m-yyyy`` date parsed (bad -> NULL).
    Every row is kept; ``_ord`` carries the stored order when present."""
    cols = [
        F.col("urn").cast("bigint").alias("urn"),
        F.col("link_urn").cast("bigint").alias("link_urn"),
        F.col("link_type").cast("string").alias("link_type"),
        day_first_date(F.col("link_established_date").cast("string")).alias("link_established_date"),
    ]
    if ORD in links.columns:
        cols.append(F.col(ORD))
    return links.select(*cols)


def conform_register(register: DataFrame) -> DataFrame:
    """Select, rename and type the register columns. Status text is kept exactly; a blank
    status stays an empty string."""
    return register.select(
        F.col("urn").cast("bigint").alias("urn"),
        F.col("establishment_name").cast("string").alias("establishment_name"),
        day_first_date(F.col("open_date").cast("string")).alias("open_date"),
        day_first_date(F.col("close_date").cast("string")).alias("close_date"),
        F.col("reason_establishment_closed_code").try_cast("int").alias("reason_establishment_closed"),
        F.col("reason_establishment_opened_code").try_cast("int").alias("reason_establishment_opened"),
        F.col("establishment_status_name").cast("string").alias("establishment_status"),
        F.col("establishment_type_group_name").cast("string").alias("establishment_type_group"),
        F.col("phase_of_education_name").cast("string").alias("phase_of_education"),
        F.col("type_of_establishment_name").cast("string").alias("type_of_establishment_name"),
        F.col("establishment_status_code").try_cast("int").alias("establishment_status_code"),
        F.col("statutory_low_age").try_cast("int").alias("statutory_low_age"),
        F.col("statutory_high_age").try_cast("int").alias("statutory_high_age"),
    )


def flip_predecessor_links(links: DataFrame) -> DataFrame:
    """Rows whose type contains ``Pred`` (case-sensitive), reversed to old -> new pairs."""
    cols = [
        F.col("link_urn").alias("predecessor_urn"),
        F.col("urn").alias("successor_urn"),
        F.col("link_type").alias("predecessor_link_type"),
    ]
    if ORD in links.columns:
        cols.append(F.col(ORD))
    return links.where(F.col("link_type").contains(config.PREDECESSOR_MARK)).select(*cols)


def distinct_keep_first(df: DataFrame, keys: list[str], order: str = ORD) -> DataFrame:
    """The first whole row per ``keys`` (NULL keys form their own group), by ``order``.

    A grouped ``min_by`` rather than a window: the aggregation combines map-side, so a key that
    holds a large share of the rows never lands whole on one task before it is reduced."""
    payload = [c for c in df.columns if c not in keys]
    firsts = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_first"))
    return firsts.select(*keys, *[F.col("_first." + c).alias(c) for c in payload]).select(*df.columns)


def reconcile_links(links: DataFrame) -> DataFrame:
    """Reconcile successor and predecessor statements into one row per (old, new) pair.

    ``Succ`` rows match the flipped ``Pred`` rows on the old school only; the new school is the
    ``Succ`` target, else the ``Pred`` one. Output order is the ``Succ`` rows in input order, each
    followed by its matches, then unmatched ``Pred`` rows; the first row per pair is kept.
    ``links`` must carry ``_ord``.

    A ``Succ`` row that names its target can only keep its first match, and of an old school's rows
    without one only the first counts. So rows are reduced before they are joined, and a school with
    many statements of both kinds gives no more rows than it has statements."""
    succ = links.where(F.col("link_type").contains(config.SUCCESSOR_MARK)).select(
        F.col("urn").alias("s_urn"), F.col("link_urn").alias("s_link_urn"),
        F.col("link_type").alias("s_link_type"), F.col(ORD).alias("s_ord"))
    pred = flip_predecessor_links(links).withColumnRenamed(ORD, "p_ord")
    named = succ.where(F.col("s_link_urn").isNotNull()).join(
        distinct_keep_first(pred, ["predecessor_urn"], "p_ord").drop("successor_urn"),
        F.col("s_urn") == F.col("predecessor_urn"), "left").withColumn("successor_urn", F.lit(None).cast("bigint"))
    unnamed = distinct_keep_first(succ.where(F.col("s_link_urn").isNull()), ["s_urn"], "s_ord").join(
        pred, F.col("s_urn") == F.col("predecessor_urn"), "left")
    unmatched = pred.join(succ, F.col("s_urn") == F.col("predecessor_urn"), "left_anti")
    out = named.unionByName(unnamed).unionByName(unmatched, allowMissingColumns=True).select(
        F.coalesce("s_urn", "predecessor_urn").alias("urn"),
        F.coalesce("s_link_urn", "successor_urn").alias("link_urn"),
        F.col("s_link_type").alias("link_type"),
        F.col("predecessor_link_type"),
        F.struct(
            F.col("s_ord").isNull().alias("unmatched_pred"),
            F.col("s_ord").alias("s"),
            F.col("p_ord").alias("p"),
        ).alias(ORD),
    )
    return distinct_keep_first(out, ["urn", "link_urn"])


def enrich_links(edges: DataFrame, register: DataFrame) -> DataFrame:
    """Attach the register facts of both ends: ``old_*`` for ``urn``, ``new_*`` for
    ``link_urn``; NULL when that school is not registered."""
    reg = conform_register(register) if "establishment_status_name" in register.columns else register
    old = reg.select(F.col("urn").alias("_old_urn"),
                     *[F.col(c).alias("old_" + c) for c in REGISTER_COLUMNS])
    new = reg.select(F.col("urn").alias("_new_urn"),
                     *[F.col(c).alias("new_" + c) for c in REGISTER_COLUMNS])
    out = (edges.join(old, edges["urn"] == old["_old_urn"], "left")
           .join(new, edges["link_urn"] == new["_new_urn"], "left"))
    return out.drop("_old_urn", "_new_urn")


def filter_link_status(edges: DataFrame) -> DataFrame:
    """Keep links from schools no longer ``Open`` to schools not ``Proposed to open``.
    A NULL status (unregistered school) drops the link; a blank one keeps it."""
    return edges.where(
        (F.col("old_establishment_status") != config.STATUS_OPEN)
        & (F.col("new_establishment_status") != config.STATUS_PROPOSED))


def drop_amalgamations(edges: DataFrame, days: int = config.AMALGAMATION_DAYS) -> DataFrame:
    """Drop links where the old school closed more than ``days`` after the new one opened.
    Exactly ``days``, or a NULL date, keeps the link."""
    late = F.col("old_close_date") > F.date_add(F.col("new_open_date"), days)
    return edges.where(~F.coalesce(late, F.lit(False)))


def drop_link_types(edges: DataFrame, words: tuple[str, ...] = config.EXCLUDED_LINK_WORDS) -> DataFrame:
    """Drop links whose either stated type contains one of ``words``, case ignored."""
    bad = contains_any(F.col("link_type"), words) | contains_any(F.col("predecessor_link_type"), words)
    return edges.where(~bad)


def drop_reason_codes(edges: DataFrame, code: int = config.AMALGAMATION_REASON_CODE) -> DataFrame:
    """Drop links whose old school closed, or new school opened, for reason ``code``.
    NULL codes keep the link."""
    bad = (F.col("old_reason_establishment_closed").eqNullSafe(code)
           | F.col("new_reason_establishment_opened").eqNullSafe(code))
    return edges.where(~bad)


def _keep_degree_one(edges: DataFrame, key: str) -> DataFrame:
    # Grouped count plus a semi join instead of a window over the key: the count combines
    # map-side, and the semi join is split by adaptive execution if one key is hot. Both read the
    # links that are left so far, which are written once.
    edges = cut_lineage(edges)
    single = edges.groupBy(key).count().where(F.col("count") == 1).select(key)
    return edges.join(single, key, "left_semi")


def drop_splits(edges: DataFrame) -> DataFrame:
    """Drop every link of an old school that has more than one link (a self-link counts)."""
    return _keep_degree_one(edges, "urn")


def drop_merges(edges: DataFrame) -> DataFrame:
    """Drop every link into a new school that has more than one incoming link."""
    return _keep_degree_one(edges, "link_urn")


def drop_self_links(edges: DataFrame) -> DataFrame:
    """Drop links from a school to itself."""
    return edges.where(F.col("urn") != F.col("link_urn"))


def drop_age_range_changes(edges: DataFrame) -> DataFrame:
    """Drop links where an infant or junior school became a full primary: a primary whose top
    age rises past 9, or a new primary whose bottom age falls below 7. Unknown keeps the link."""
    junior_to_primary = (
        (F.col("old_phase_of_education") == config.PRIMARY_PHASE)
        & (F.col("old_statutory_high_age") <= config.JUNIOR_TOP_AGE)
        & (F.col("new_statutory_high_age") > config.JUNIOR_TOP_AGE))
    infant_to_primary = (
        (F.col("new_phase_of_education") == config.PRIMARY_PHASE)
        & (F.col("old_statutory_low_age") >= config.INFANT_BOTTOM_AGE)
        & (F.col("new_statutory_low_age") < config.INFANT_BOTTOM_AGE))
    return edges.where(~F.coalesce(junior_to_primary, F.lit(False))
                       & ~F.coalesce(infant_to_primary, F.lit(False)))


def drop_name_merges(edges: DataFrame) -> DataFrame:
    """Drop links where a school named as infant or junior (one, not both) merged into a school
    named primary. Case is ignored and a NULL name reads as empty."""
    old = F.coalesce(F.col("old_establishment_name"), F.lit(""))
    new = F.coalesce(F.col("new_establishment_name"), F.lit(""))
    lower_school = contains_any(old, config.LOWER_SCHOOL_WORDS)
    upper_school = contains_any(old, config.UPPER_SCHOOL_WORDS)
    for w in config.UPPER_SCHOOL_WHOLE_WORDS:
        upper_school = upper_school | has_word(old, w)
    merged = (
        (lower_school != upper_school)
        & ~has_word(old, config.FULL_PRIMARY_WORD)
        & has_word(new, config.FULL_PRIMARY_WORD)
        & ~contains_any(new, config.NEW_NAME_FORBIDDEN_WORDS))
    return edges.where(~merged)


# The edge rules in the order they apply.
EDGE_RULES = (
    ("filter_link_status", filter_link_status),
    ("drop_amalgamations", drop_amalgamations),
    ("drop_link_types", drop_link_types),
    ("drop_reason_codes", drop_reason_codes),
    ("drop_splits", drop_splits),
    ("drop_merges", drop_merges),
    ("drop_self_links", drop_self_links),
    ("drop_age_range_changes", drop_age_range_changes),
    ("drop_name_merges", drop_name_merges),
)


def apply_edge_rules(enriched: DataFrame, upto: str | None = None) -> DataFrame:
    """Apply the edge rules in order, stopping after rule ``upto`` when given."""
    out = enriched
    for name, rule in EDGE_RULES:
        out = rule(out)
        if name == upto:
            break
    return out
