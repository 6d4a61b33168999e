"""Directory curation and licence/audience usage reports.

Directory exports (users, subscribed SKUs, groups, group members) are daily
snapshots; reports read each at its newest snapshot date, found with a
scalar subquery and applied as a plain filter. Users are joined to their
distinct licences, to the SKU list and to the per-user audit summary with
equi-joins whose strategy (broadcast or sort-merge) adaptive execution picks
from measured sizes; the SKU list is a few rows, the user tables are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.derive import (
    STATUS_NEVER,
    array_count,
    distinct_with_null,
    distinct_with_null_if,
    is_reporting_license,
    joined_text,
    license_name,
    snapshot_date,
)
from tenantlens.operators.graph import reachable_pairs
from tenantlens.operators.snapshots import latest_per_key, newest_directory_rows
from tenantlens.plans.activity import user_activity_summary
from tenantlens.sources.tables import read_table

GROUP_MEMBER_TYPE = "#microsoft.graph.group"


def _one_per(df: DataFrame, keys: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """One row per key; rows sharing a key are copies, and the pick is deterministic anyway."""
    payload = [c for c in df.columns if c not in keys]
    return latest_per_key(df, list(keys), [F.struct(*payload)] if payload else [F.lit(0)], drop_null_keys)


# ---------------------------------------------------------------- curated directory tables

def newest_users(users: DataFrame) -> DataFrame:
    """One row per user id of the newest directory export."""
    return _one_per(newest_directory_rows(users), ["id"])


def directory_users(users: DataFrame) -> DataFrame:
    return newest_users(users).select(
        F.col("id").alias("UserObjectId"), F.col("displayName").alias("DisplayName"),
        F.col("userPrincipalName").alias("UserPrincipalName"), F.col("mail").alias("Mail"),
        F.col("accountEnabled").alias("AccountEnabled"), F.col("userType").alias("UserType"),
        array_count("assignedLicenses").alias("AssignedLicenseCount"))


def user_licenses(users: DataFrame) -> DataFrame:
    """One row per user and assigned licence (repeats kept), disabled plans as text."""
    lic = newest_users(users).select("id", "userPrincipalName",
                                     F.explode("assignedLicenses").alias("l"))
    return lic.select(F.col("id").alias("UserObjectId"),
                      F.col("userPrincipalName").alias("UserPrincipalName"),
                      F.col("l.skuId").alias("SkuId"),
                      F.coalesce(joined_text("l.disabledPlans"), F.lit("")).alias("DisabledPlans"))


def subscribed_sku_units(skus: DataFrame) -> DataFrame:
    newest = _one_per(newest_directory_rows(skus), ["skuId"])
    return newest.select(
        F.col("skuId").alias("SkuId"), F.col("skuPartNumber").alias("SkuPartNumber"),
        F.col("capabilityStatus").alias("CapabilityStatus"),
        F.col("consumedUnits").alias("ConsumedUnits"),
        F.col("prepaidUnits.enabled").alias("EnabledUnits"),
        F.col("prepaidUnits.suspended").alias("SuspendedUnits"),
        F.col("prepaidUnits.warning").alias("WarningUnits"))


def group_inventory(groups: DataFrame) -> DataFrame:
    newest = _one_per(newest_directory_rows(groups), ["id"])
    return newest.select(
        F.col("id").alias("GroupId"), F.col("displayName").alias("GroupDisplayName"),
        F.col("mail").alias("Mail"), F.col("mailEnabled").alias("MailEnabled"),
        F.col("securityEnabled").alias("SecurityEnabled"),
        joined_text("groupTypes").alias("GroupTypes"),
        F.col("isPowerBIAudienceGroup").alias("IsPowerBIAudienceGroup"))


def group_member_list(members: DataFrame) -> DataFrame:
    """Direct memberships of the newest export, one row per (group, member)."""
    newest = newest_directory_rows(members).select(
        F.col("groupId").alias("GroupId"), F.col("groupDisplayName").alias("GroupDisplayName"),
        F.col("isPowerBIAudienceGroup").alias("IsPowerBIAudienceGroup"),
        F.col("memberId").alias("MemberObjectId"), F.col("displayName").alias("DisplayName"),
        F.col("userPrincipalName").alias("UserPrincipalName"), F.col("mail").alias("Mail"),
        F.col("accountEnabled").alias("AccountEnabled"), F.col("userType").alias("UserType"))
    return _one_per(newest, ["GroupId", "MemberObjectId"], drop_null_keys=False)


def parse_id_list(text: str | None) -> list[str]:
    """Comma-separated ids, each trimmed and lower-cased; empty entries dropped."""
    return [p.strip().lower() for p in (text or "").split(",") if p.strip()]


def audience_groups(groups: DataFrame, audience_ids: str = "") -> DataFrame:
    """Security-enabled groups of the newest export, flagged when their id is listed.

    An empty list flags every group; ids compare without regard to case.
    """
    ids = parse_id_list(audience_ids)
    newest = _one_per(newest_directory_rows(groups), ["id"]).where(F.col("securityEnabled"))
    flag = F.lower("id").isin(ids) if ids else F.lit(True)
    return newest.select(F.col("id").alias("GroupId"), F.col("displayName").alias("GroupDisplayName"),
                         F.coalesce(flag, F.lit(False)).alias("is_audience"))


def transitive_group_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Each group's direct and nested user members with the fewest-edge depth.

    The rounds of the search carry groups only; users join once at its end.
    """
    edges = newest_directory_rows(members).where("groupId is not null and memberId is not null").select(
        "groupId", "memberId", F.coalesce(F.col("memberType") == GROUP_MEMBER_TYPE, F.lit(False)).alias("is_group")).distinct()
    nested = reachable_pairs(edges.where("is_group").select(F.col("groupId").alias("src"), F.col("memberId").alias("dst"), F.lit(True).alias("dst_is_group")))
    users = edges.where("not is_group").select("groupId", F.col("memberId").alias("node"))
    own = users.select(F.col("groupId").alias("root"), "node", F.lit(1).alias("depth"))
    below = nested.select("root", F.col("node").alias("groupId"), (F.col("depth") + 1).alias("depth")).join(users, "groupId").select("root", "node", "depth")
    pairs = own.unionByName(below).groupBy("root", "node").agg(F.min("depth").alias("depth"))
    info = group_inventory(groups).select("GroupId", "GroupDisplayName", "IsPowerBIAudienceGroup")
    return pairs.select(F.col("root").alias("GroupId"), F.col("node").alias("MemberObjectId"),
                        F.col("depth").cast("int").alias("depth")) \
        .join(info, "GroupId", "left") \
        .select("GroupId", "GroupDisplayName", "IsPowerBIAudienceGroup", "MemberObjectId", "depth")


# ---------------------------------------------------------------- licence and usage joins

SUMMARY_COLUMNS = ("LastActivityDate", "ActivityCount", "FirstActivityDate", "DistinctWorkspaces",
                   "DistinctArtifacts", "DaysSinceLastActivity", "ActivityStatus")


def _distinct_skus(users: DataFrame) -> DataFrame:
    """(id, SkuId): each user's distinct licence SKUs; none gives one null SkuId."""
    return users.select("id", F.explode_outer(F.array_distinct("assignedLicenses.skuId")).alias("SkuId"))


def _sku_names(skus: DataFrame) -> DataFrame:
    return subscribed_sku_units(skus).select("SkuId", "SkuPartNumber")


def _with_activity(df: DataFrame, summary: DataFrame, upn_col: str) -> DataFrame:
    """Left-joins the per-user summary on principal name; no activity gives zero counts."""
    s = summary.select(F.col("UserId").alias("_upn"), *SUMMARY_COLUMNS)
    joined = df.join(s, F.col(upn_col) == F.col("_upn"), "left").drop("_upn")
    return joined.withColumns({
        "ActivityCount": F.coalesce("ActivityCount", F.lit(0)).cast("bigint"),
        "DistinctWorkspaces": F.coalesce("DistinctWorkspaces", F.lit(0)).cast("bigint"),
        "DistinctArtifacts": F.coalesce("DistinctArtifacts", F.lit(0)).cast("bigint"),
        "ActivityStatus": F.coalesce("ActivityStatus", F.lit(STATUS_NEVER)),
    })


def license_activity(users: DataFrame, skus: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """Every newest directory user with each distinct licence and their audit summary."""
    u = newest_users(users)
    people = u.select("id", F.col("displayName").alias("DisplayName"),
                      F.col("userPrincipalName").alias("UserPrincipalName"), F.col("mail").alias("Mail"),
                      F.col("accountEnabled").alias("AccountEnabled"), F.col("userType").alias("UserType"),
                      array_count("assignedLicenses").alias("AssignedLicenseCount"),
                      F.explode_outer(F.array_distinct("assignedLicenses.skuId")).alias("SkuId"))
    rows = people.join(_sku_names(skus), "SkuId", "left")
    rows = _with_activity(rows, user_activity_summary(events, as_of), "UserPrincipalName")
    return rows.select(
        F.col("id").alias("UserObjectId"), "DisplayName", "UserPrincipalName", "Mail", "AccountEnabled",
        "UserType", "AssignedLicenseCount", "SkuId", "SkuPartNumber",
        license_name("SkuPartNumber").alias("LicenseName"),
        is_reporting_license("SkuPartNumber").alias("IsPowerBILicense"),
        *SUMMARY_COLUMNS, (F.col("ActivityCount") > 0).alias("HasActivity"))


def license_activity_status_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("LicenseName", "ActivityStatus").agg(
        F.count_distinct("UserPrincipalName").cast("bigint").alias("user_count"))


def license_measures(rows: DataFrame, by: Sequence[str] = ("AccountEnabled", "UserType")) -> DataFrame:
    """Total, active, inactive, licensed and licensed-inactive distinct users per group."""
    upn = "UserPrincipalName"
    active = F.col("HasActivity")
    licensed = F.col("IsPowerBILicense")
    return rows.groupBy(*by).agg(
        F.count_distinct(upn).cast("bigint").alias("total_users"),
        F.count_distinct(F.when(active, F.col(upn))).cast("bigint").alias("active_users"),
        F.count_distinct(F.when(~active, F.col(upn))).cast("bigint").alias("inactive_users"),
        F.count_distinct(F.when(licensed, F.col(upn))).cast("bigint").alias("licensed_users"),
        F.count_distinct(F.when(licensed & ~active, F.col(upn))).cast("bigint")
        .alias("licensed_inactive_users"))


def licensed_inactive_users(rows: DataFrame) -> DataFrame:
    """Holders of a reporting licence without any audit activity, for licence reclaim."""
    flagged = rows.where(F.col("IsPowerBILicense") & ~F.col("HasActivity"))
    return flagged.groupBy("UserPrincipalName").agg(
        F.min(F.struct("UserObjectId", "DisplayName", "AccountEnabled")).alias("u"),
        F.sort_array(F.collect_set("LicenseName")).alias("licences")) \
        .select("UserPrincipalName", "u.UserObjectId", "u.DisplayName", "u.AccountEnabled", "licences")


def _audience_members(members: DataFrame) -> DataFrame:
    """Members of audience groups (flag true or unknown) in the newest export."""
    return group_member_list(members).where(F.coalesce(F.col("IsPowerBIAudienceGroup"), F.lit(True)))


def audience_activity(members: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """(GroupId, UserPrincipalName, HasUsedPowerBI) per audience-group member.

    The input ``audience_measures`` needs, without the licence joins of
    ``audience_usage``: those only repeat a member once per licence, which
    distinct counts per principal name ignore.
    """
    rows = _with_activity(_audience_members(members).select("GroupId", "UserPrincipalName"),
                          user_activity_summary(events, as_of), "UserPrincipalName")
    return rows.select("GroupId", "UserPrincipalName", (F.col("ActivityCount") > 0).alias("HasUsedPowerBI"))


def audience_usage(members: DataFrame, users: DataFrame, skus: DataFrame, events: DataFrame,
                   as_of=None) -> DataFrame:
    """Audience-group members (flag true or unknown) with licences and audit activity."""
    m = _audience_members(members)
    lic = _distinct_skus(newest_users(users)).where(F.col("SkuId").isNotNull())
    rows = m.join(lic, m["MemberObjectId"] == lic["id"], "left").drop("id") \
        .join(_sku_names(skus), "SkuId", "left")
    rows = _with_activity(rows, user_activity_summary(events, as_of), "UserPrincipalName")
    return rows.select(
        "GroupId", "GroupDisplayName", "IsPowerBIAudienceGroup", "MemberObjectId", "DisplayName",
        "UserPrincipalName", "Mail", "AccountEnabled", "UserType", "LastActivityDate", "ActivityCount",
        "FirstActivityDate", "DistinctWorkspaces", "DistinctArtifacts", "DaysSinceLastActivity",
        "ActivityStatus", "SkuId", "SkuPartNumber", license_name("SkuPartNumber").alias("LicenseName"),
        is_reporting_license("SkuPartNumber").alias("HasPowerBILicense"),
        (F.col("ActivityCount") > 0).alias("HasUsedPowerBI"))


def audience_measures(rows: DataFrame) -> DataFrame:
    """Per audience group: distinct members, with and without activity, usage rate.

    Distinct counts count a null principal name (a nested group) as one value.
    """
    used = F.col("HasUsedPowerBI")
    agg = rows.groupBy("GroupId").agg(
        distinct_with_null("UserPrincipalName").alias("audience_users"),
        distinct_with_null_if(used, "UserPrincipalName").alias("with_activity"),
        distinct_with_null_if(~used, "UserPrincipalName").alias("without_activity"))
    return agg.withColumn("usage_rate", F.try_divide(F.col("with_activity").cast("double"),
                                                     F.col("audience_users")))


# ---------------------------------------------------------------- upsert of directory users

def users_by_snapshot(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("UserObjectId"), F.col("userPrincipalName").alias("UserPrincipalName"),
        F.col("mail").alias("Mail"), F.col("accountEnabled").alias("AccountEnabled"),
        F.col("userType").alias("UserType"), array_count("assignedLicenses").alias("AssignedLicenseCount"),
        snapshot_date("source_file").alias("SnapshotDate"))


def newest_and_previous(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(previous, newest): the users of the last two snapshot dates."""
    rows = users_by_snapshot(users)
    newest_date = rows.select(F.max("SnapshotDate")).scalar()
    previous_date = rows.where(F.col("SnapshotDate") < newest_date).select(F.max("SnapshotDate")).scalar()
    return (rows.where(F.col("SnapshotDate") == previous_date),
            rows.where(F.col("SnapshotDate") == newest_date))


# ---------------------------------------------------------------- jobs over a feed root

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def run_user_licenses(spark, root):
    return user_licenses(_t(spark, root, "directory_users"))


def run_subscribed_sku_units(spark, root):
    return subscribed_sku_units(_t(spark, root, "subscribed_skus"))


def run_group_inventory(spark, root):
    return group_inventory(_t(spark, root, "directory_groups"))


def run_group_member_list(spark, root):
    return group_member_list(_t(spark, root, "group_members"))


def run_audience_groups(spark, root):
    """With no configured list every security group is an audience."""
    return audience_groups(_t(spark, root, "directory_groups"), "")


def run_transitive_group_members(spark, root):
    return transitive_group_members(_t(spark, root, "group_members"), _t(spark, root, "directory_groups"))


def _license_rows(spark, root):
    return license_activity(_t(spark, root, "directory_users"), _t(spark, root, "subscribed_skus"),
                            _t(spark, root, "activity_events"))


def run_license_activity(spark, root):
    return _license_rows(spark, root)


def run_license_activity_status_counts(spark, root):
    return license_activity_status_counts(_license_rows(spark, root))


def run_license_measures(spark, root):
    return license_measures(_license_rows(spark, root), ("AccountEnabled", "UserType"))


def run_licensed_inactive_users(spark, root):
    return licensed_inactive_users(_license_rows(spark, root))


def _audience_rows(spark, root):
    return audience_usage(_t(spark, root, "group_members"), _t(spark, root, "directory_users"),
                          _t(spark, root, "subscribed_skus"), _t(spark, root, "activity_events"))


def run_audience_usage(spark, root):
    return _audience_rows(spark, root)


def run_audience_measures(spark, root):
    return audience_measures(audience_activity(_t(spark, root, "group_members"),
                                               _t(spark, root, "activity_events")))
