"""The look-up lists and the staff roster: pipelines, users, calendars, forms and ad accounts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    ifnull,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import funnel_step
from funnelhouse.functions.columns import ColumnLike, case_when, null_as_false, named
from funnelhouse.functions.text import first_non_empty, is_non_empty, fill_null, trimmed
from funnelhouse.sources import files

# The catalog follows the size of the business's set-up, not that of its records. Beyond this
# size its joins lose their broadcast hint and are planned like any other.
MAX_BROADCAST_BYTES = 8 << 20

# The pipelines that belong to each line of business.
PIPELINE_TYPES = {
    "admissions": (V.EDUCATION, V.ADMISSION),
    "visa": (V.VISA, V.SKILLS, V.VISA_SERVICE),
    "accounts": (V.ACCOUNTS,),
}


class Catalog:
    """Dimension tables, and `with_...` look-ups that add columns to rows without changing them."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows

    def of_kind(self, kind: str) -> DataFrame:
        return self.rows.filter(col("kind") == kind)

    def pipelines(self) -> DataFrame:
        return self._pipelines().drop("stages")

    def stages(self) -> DataFrame:
        """One row per stage. A pipeline without stages has one with a null `stage_order`."""
        stages = self._pipelines().select(
            "*", posexplode_outer("stages").alias("order", "stage")
        )
        return stages.select(
            "pipeline_id",
            *named(
                stage_order="order",
                stage_id="stage.id",
                stage_name=fill_null("stage.name", ""),
                funnel_step=funnel_step("stage.name"),
            ),
        )

    def users(self) -> DataFrame:
        full_name = trimmed(concat_ws(" ", "first_name", "last_name"))
        return self.of_kind("user").select(
            *named(
                user_id="id",
                user_name=first_non_empty("name", full_name),
                email="email",
                deleted=null_as_false("deleted"),
            )
        )

    def consultants(self) -> DataFrame:
        return self.of_kind("consultant").selectExpr(
            "id AS consultant_id",
            "name AS consultant_name",
            "office",
            "service",
            "is_paid",
        )

    def team_members(self) -> DataFrame:
        """The `user_id` of everyone in a sales team."""
        members = self.of_kind("team").select(explode("member_ids").alias("user_id"))
        return members.dropna().distinct()

    def calendars(self) -> DataFrame:
        """Calendars with the consultant named in their title, else by their first such member.

        Going by names also places calendars that the roster does not list yet.
        """
        member_name = concat_ws(
            " ", fill_null("first_name", ""), fill_null("last_name", "")
        )
        users = self.of_kind("user").select(
            *named(member_id="id", member_name=member_name)
        )
        named_members = self.with_consultant_named_in(users, "member_name").select(
            "member_id", col("consultant_id").alias("by_member")
        )
        calendars = self.of_kind("calendar").select(
            "id", "name", "is_active", "member_ids"
        )
        members = calendars.select(
            "id", posexplode("member_ids").alias("position", "member_id")
        )
        first_named = (
            members.join(self.small(named_members.dropna()), "member_id")
            .groupBy("id")
            .agg(min_by("by_member", "position").alias("by_member"))
        )

        consultant = coalesce("consultant_id", "by_member")
        matched_by = case_when(
            [(isnotnull("consultant_id"), "name"), (isnotnull("by_member"), "member")]
        )
        by_name = self.with_consultant_named_in(calendars, "name")
        return by_name.join(first_named, "id", "left").select(
            *named(
                calendar_id="id",
                calendar_name=fill_null("name", ""),
                is_active=ifnull("is_active", lit(True)),
                consultant_id=consultant,
                matched_by=matched_by,
                is_named_consultant=consultant.isNotNull(),
            )
        )

    def with_name(
        self, rows: DataFrame, kind: str, id_column: str, name: str
    ) -> DataFrame:
        """Add the catalog name of `id_column` as the column `name`."""
        names = self.of_kind(kind).selectExpr(f"id AS {id_column}", f"name AS {name}")
        return rows.join(self.small(names), id_column, "left")

    def with_account_label(self, rows: DataFrame) -> DataFrame:
        return self.with_name(rows, "ad_account", "account_id", "account_label")

    def with_calendar_name(self, rows: DataFrame) -> DataFrame:
        return self.with_name(rows, "calendar", "calendar_id", "calendar_name")

    def with_user_name(self, rows: DataFrame, id_column: str, name: str) -> DataFrame:
        """Add the display name of the user in `id_column` as the column `name`."""
        names = self.users().selectExpr(
            f"user_id AS {id_column}", f"user_name AS {name}"
        )
        return rows.join(self.small(names), id_column, "left")

    def with_stage(self, opportunities: DataFrame) -> DataFrame:
        """Add `pipeline_name`, and `stage_name` and `stage_order` if the stage is known."""
        pipelines = self.of_kind("pipeline").selectExpr(
            "id AS pipeline_id",
            "name AS pipeline_name",
            "stages.id AS _stage_ids",
            "stages.name AS _stage_names",
        )
        return (
            opportunities.join(self.small(pipelines), "pipeline_id", "left")
            .selectExpr(
                "*",
                "nullif(int(array_position(_stage_ids, stage_id)), 0) - 1 stage_order",
            )
            .selectExpr("*", "get(_stage_names, stage_order) AS stage_name")
            .drop("_stage_ids", "_stage_names")
        )

    def with_consultant(
        self, rows: DataFrame, member_column: str = "calendar_id"
    ) -> DataFrame:
        """Add `consultant_id`, `office` and `is_paid` of whoever lists that calendar or user."""
        roster = (
            self.of_kind("consultant")
            .withColumn(member_column, explode("member_ids"))
            .groupBy(member_column)
            .agg(
                expr("min(struct(id AS consultant_id, office, is_paid)) AS consultant")
            )
            .select(member_column, "consultant.*")
        )
        return rows.join(self.small(roster), member_column, "left")

    def with_consultant_named_in(self, rows: DataFrame, text: ColumnLike) -> DataFrame:
        """Add `consultant_id` and `office` of the first consultant whose name is in the text."""
        roster = self.of_kind("consultant").filter(is_non_empty("match_text"))
        in_order = roster.selectExpr(
            "sort_array(collect_list(struct(id, office, match_text)))"
        )
        lowered = lower(text)
        match = get(
            F.filter("_roster", lambda entry: lowered.contains(entry.match_text)), 0
        )
        return (
            rows.withColumn("_roster", in_order.scalar())
            .withColumns({"consultant_id": match["id"], "office": match["office"]})
            .drop("_roster")
        )

    def field_keys(self) -> Column:
        """A map from custom field id to lower-case key, for look-ups inside a row's list."""
        entry = struct("id", lower(first_non_empty("field_key", "name")))
        return self.of_kind("field").agg(map_from_entries(collect_list(entry))).scalar()

    def stage_checksum(self) -> int:
        """A number that changes whenever the stages of any pipeline do."""
        checksums = self.of_kind("pipeline").selectExpr(
            "bit_xor(xxhash64(id, to_json(stages)))"
        )
        return abs(checksums.first()[0] or 0)

    def small(self, rows: DataFrame) -> DataFrame:
        """Mark rows drawn from the catalog for broadcast, provided that the catalog is small."""
        return broadcast(rows) if self._fits_broadcast else rows

    @cached_property
    def _fits_broadcast(self) -> bool:
        return files.is_input_within_size(self.rows, MAX_BROADCAST_BYTES)

    def _pipelines(self) -> DataFrame:
        name = col("name")
        kind = case_when(
            [(name.isin(*names), t) for t, names in PIPELINE_TYPES.items()], "other"
        )
        return self.of_kind("pipeline").select(
            *named(
                pipeline_id="id",
                pipeline_name=fill_null(name, ""),
                pipeline_type=kind,
                is_canonical=kind != "other",
                stages="stages",
            )
        )
