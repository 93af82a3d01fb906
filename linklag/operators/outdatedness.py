"""How far top-category pages lag behind the pages they link to.

A page's gap is the largest number of days by which a page it links to (by
title, among the pages of the top categories) was modified later than itself.
The largest gap only needs the newest date among the pages holding each title,
so the per-page result joins links to one row per title instead of expanding
every link into (source, target) pairs; :func:`link_outdatedness` still gives
the pairs when they are wanted.

The per-category winner is an aggregate (``max`` over a struct of gap, page id
and title), which Spark combines map-side; a window per category would put a
category holding a third of all memberships into one task.

Options, with their defaults:

* ``k=10``: how many of the largest categories to analyse; ``None`` for all.
* ``day_arithmetic="calendar"``: ``"yyyymmdd"`` subtracts dates as numbers.
* ``keep_ties=False``: ``True`` repeats a page's row once per target tied at
  its largest gap, and keeps every copy of a category's winner.
* ``match_namespace=False``: ``True`` makes a link reach only the page in the
  linked namespace instead of every page sharing the title.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linklag.functions.dates import CALENDAR, days_between
from linklag.operators import pages as P
from linklag.operators.ranking import global_row_number
from linklag.session import checkpoint_root

REPORT_COLUMNS = [
    "category_id",
    "category_title",
    "category_num_pages",
    "category_rank",
    "most_outdated_page_id",
    "most_outdated_page_title",
    "days_outdated",
]

CATEGORY_PAGES_COLUMNS = [
    "category_id",
    "category_title",
    "category_num_pages",
    "page_id",
    "page_title",
    "days_outdated",
]


@dataclass(frozen=True)
class Options:
    k: int | None = 10
    day_arithmetic: str = CALENDAR
    keep_ties: bool = False
    match_namespace: bool = False


LITERAL = Options(day_arithmetic="yyyymmdd", keep_ties=True)


def _repeat(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times and drop the count column."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies)))).drop("_copy", copies)


class Outdatedness:
    """The chain of derived tables of the category report, built once and shared.

    Each property is a lazy DataFrame; properties reuse each other, so a job
    that writes several of them plans the shared parts once.
    """

    def __init__(
        self,
        page: DataFrame,
        pagelinks: DataFrame,
        category: DataFrame,
        categorylinks: DataFrame,
        options: Options = Options(),
        stored: dict[str, DataFrame] | None = None,
    ):
        self.page = page
        self.pagelinks = pagelinks
        self.category = category
        self.categorylinks = categorylinks
        self.options = options
        # Already written versions of page_metadata, page_outdatedness or
        # category_pages; later steps read them instead of recomputing.
        self.stored = dict(stored or {})

    # -- pages and memberships -------------------------------------------------

    @cached_property
    def top(self) -> DataFrame:
        return P.top_categories(self.category, self.options.k)

    @cached_property
    def memberships(self) -> DataFrame:
        if "page_metadata" in self.stored:
            sizes = self.top.select(
                F.col("cat_id").alias("category_id"), F.col("cat_pages").alias("category_num_pages")
            )
            if self.options.k is not None:
                sizes = F.broadcast(sizes)
            return self.stored["page_metadata"].select("page_id", "category_id", "category_title").join(
                sizes, "category_id"
            )
        return P.memberships(self.categorylinks, self.top, self.options.k)

    @cached_property
    def page_metadata(self) -> DataFrame:
        return (
            P.dated_pages(self.page)
            .join(self.memberships.select("page_id", "category_id", "category_title"), "page_id")
            .select(
                "page_id",
                "page_title",
                "page_namespace",
                "page_last_modified",
                "category_id",
                "category_title",
            )
        )

    @cached_property
    def members(self) -> DataFrame:
        """Each member page once, with its date (which may be NULL)."""
        if "page_metadata" in self.stored:
            return self.stored["page_metadata"].select(
                "page_id", "page_title", "page_namespace", "page_last_modified"
            ).dropDuplicates(["page_id"])
        member_ids = self.memberships.select("page_id").distinct()
        return P.dated_pages(self.page).join(member_ids, "page_id")

    @cached_property
    def dated_members(self) -> DataFrame:
        return self.members.where(F.col("page_last_modified").isNotNull())

    # -- links -----------------------------------------------------------------

    def _link_keys(self) -> list[str]:
        return ["pl_title", "pl_namespace"] if self.options.match_namespace else ["pl_title"]

    @cached_property
    def member_links(self) -> DataFrame:
        """Links whose source is a dated member page, with the source's title and date.

        Repeated link rows are not removed here: the largest gap is the same
        with or without them, and removing them up front would shuffle the
        whole link table once more. Steps that count rows remove copies after
        the joins, where far fewer rows are left.
        """
        links = self.pagelinks.select("pl_from", *self._link_keys())
        sources = self.dated_members.select(
            F.col("page_id").alias("source_page_id"),
            F.col("page_title").alias("source_page_title"),
            F.col("page_last_modified").alias("source_last_modified"),
        )
        # Pages and not links are held in memory: sorted links would fill it, as they compress well.
        return links.join(sources.hint("shuffle_hash"), F.col("pl_from") == F.col("source_page_id")).drop("pl_from")

    def _target_keys(self, df: DataFrame) -> list:
        cond = F.col("pl_title") == df["target_page_title"]
        if self.options.match_namespace:
            cond = cond & (F.col("pl_namespace") == df["target_namespace"])
        return cond

    def _join_targets(self, targets: DataFrame) -> DataFrame:
        """``member_links`` joined to ``targets`` (few rows per title) on the title.

        Adaptive execution splits the links of a title that is too large for one task.
        """
        return self.member_links.join(targets, self._target_keys(targets))

    @cached_property
    def link_outdatedness(self) -> DataFrame:
        """One row per (source, target) member pair where the target is strictly newer."""
        targets = self.dated_members.select(
            F.col("page_id").alias("target_page_id"),
            F.col("page_title").alias("target_page_title"),
            F.col("page_namespace").alias("target_namespace"),
            F.col("page_last_modified").alias("target_last_modified"),
        )
        pairs = self._join_targets(targets).where(
            F.col("target_last_modified") > F.col("source_last_modified")
        )
        return pairs.select(
            "source_page_id",
            "source_page_title",
            "source_last_modified",
            "target_page_id",
            "target_page_title",
            "target_last_modified",
            days_between("target_last_modified", "source_last_modified", self.options.day_arithmetic).alias(
                "days_outdated"
            ),
        ).dropDuplicates(["source_page_id", "target_page_id"])

    @cached_property
    def newest_per_title(self) -> DataFrame:
        """The newest date among member pages holding each title, and how many share it."""
        keys = ["target_page_title"] + (["target_namespace"] if self.options.match_namespace else [])
        targets = self.dated_members.select(
            F.col("page_title").alias("target_page_title"),
            F.col("page_namespace").alias("target_namespace"),
            F.col("page_last_modified").alias("target_last_modified"),
        )
        if not self.options.keep_ties:
            return targets.groupBy(*keys).agg(F.max("target_last_modified").alias("newest"), F.lit(1).alias("at_newest"))
        per_date = targets.groupBy(*keys, "target_last_modified").agg(F.count(F.lit(1)).alias("n"))
        best = per_date.groupBy(*keys).agg(F.max(F.struct("target_last_modified", "n")).alias("b"))
        return best.select(*keys, F.col("b.target_last_modified").alias("newest"), F.col("b.n").alias("at_newest"))

    @cached_property
    def page_gaps(self) -> DataFrame:
        """Per member page with a strictly newer target: its largest gap and, for ties, the copy count.

        Output: ``source_page_id, source_page_title, days_outdated, copies``.
        """
        if "page_outdatedness" in self.stored:
            return (
                self.stored["page_outdatedness"]
                .groupBy("source_page_id", "source_page_title", "days_outdated")
                .agg(F.count(F.lit(1)).alias("copies"))
            )
        newest = self.newest_per_title
        # Stored rows are shuffled by the join itself, which lets adaptive execution
        # split a hot title; it cannot do so right above an aggregate.
        checkpoint_root(newest.sparkSession)
        newest = newest.checkpoint(eager=True).hint("shuffle_hash")
        joined = self._join_targets(newest).where(
            F.col("newest") > F.col("source_last_modified")
        )
        group = ["source_page_id", "source_page_title", "source_last_modified"]
        if self.options.keep_ties:
            # Targets tied at the newest date may sit behind several titles;
            # each linked title counts once however often the link repeats.
            per_title = joined.dropDuplicates(["source_page_id", *self._link_keys()])
            per_date = per_title.groupBy(*group, "newest").agg(F.sum("at_newest").alias("copies"))
            best = per_date.groupBy(*group).agg(F.max(F.struct("newest", "copies")).alias("b"))
            best = best.select(*group, F.col("b.newest").alias("newest"), F.col("b.copies").alias("copies"))
        else:
            best = joined.groupBy(*group).agg(F.max("newest").alias("newest")).withColumn("copies", F.lit(1).cast("long"))
        return best.select(
            "source_page_id",
            "source_page_title",
            days_between("newest", "source_last_modified", self.options.day_arithmetic).alias("days_outdated"),
            F.col("copies").cast("long").alias("copies"),
        )

    @cached_property
    def page_outdatedness(self) -> DataFrame:
        gaps = self.page_gaps
        if self.options.keep_ties:
            return _repeat(gaps, "copies")
        return gaps.drop("copies")

    # -- categories ------------------------------------------------------------

    @cached_property
    def category_gaps(self) -> DataFrame:
        if "category_pages" in self.stored:
            return (
                self.stored["category_pages"]
                .groupBy(*CATEGORY_PAGES_COLUMNS)
                .agg(F.count(F.lit(1)).alias("copies"))
            )
        joined = self.memberships.join(
            self.page_gaps, F.col("page_id") == F.col("source_page_id")
        )
        return joined.select(
            "category_id",
            "category_title",
            "category_num_pages",
            "page_id",
            F.col("source_page_title").alias("page_title"),
            "days_outdated",
            "copies",
        )

    @cached_property
    def category_pages(self) -> DataFrame:
        gaps = self.category_gaps
        if self.options.keep_ties:
            return _repeat(gaps, "copies").select(*CATEGORY_PAGES_COLUMNS)
        return gaps.select(*CATEGORY_PAGES_COLUMNS)

    @cached_property
    def category_winners(self) -> DataFrame:
        """Per category, the member with the largest gap, ties to the higher page id."""
        best = self.category_gaps.groupBy("category_id", "category_title", "category_num_pages").agg(
            F.max(F.struct("days_outdated", "page_id", "page_title", "copies")).alias("w")
        )
        winners = best.select(
            "category_id",
            "category_title",
            "category_num_pages",
            F.col("w.page_id").alias("most_outdated_page_id"),
            F.col("w.page_title").alias("most_outdated_page_title"),
            F.col("w.days_outdated").alias("days_outdated"),
            F.col("w.copies").alias("copies"),
        )
        if self.options.keep_ties:
            return _repeat(winners, "copies")
        return winners.drop("copies")

    @cached_property
    def category_report(self) -> DataFrame:
        order = [F.col("category_num_pages").desc(), F.col("category_id").asc()]
        winners = self.category_winners
        if self.options.k is not None:
            # At most k categories (times tied copies): one small window.
            ranked = winners.withColumn("category_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
        else:
            ranked = global_row_number(winners, order, "category_rank")
        return ranked.select(*REPORT_COLUMNS)


def analyse(tables, options: Options = Options(), stored: dict[str, DataFrame] | None = None) -> Outdatedness:
    """Build the analysis over a :class:`linklag.sources.tables.Tables`-like object."""
    return Outdatedness(tables.page, tables.pagelinks, tables.category, tables.categorylinks, options, stored)
