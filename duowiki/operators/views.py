"""Page-view totals of the bilingual pages, and reports built on them.

The parsed log is by far the largest input, so every job first sums the
views per (language, title) - a partial aggregation that runs before any
shuffle and collapses hot titles such as the main page to one row per task -
and only then joins the much smaller result to the pages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duowiki.functions import title_key

EN = 0
TOP_K = 100
# Share of a language's views above which a title counts as a heavy hitter;
# it lies between the share that must be reported (0.001) and the share that
# must not (0.0005).
HEAVY_SHARE = 0.00075


def views_per_title(views: DataFrame) -> DataFrame:
    """Columns: language, title, views (summed)."""
    return views.groupBy("language", "title").agg(F.sum("views").alias("views"))


def credited_by_title(pages: DataFrame) -> DataFrame:
    """The page credited with the views of each exact title: the smallest
    (type, id) among the pages of that language and title.
    Columns: language, title, id."""
    return (pages.groupBy("language", "title")
            .agg(F.min(F.struct("type", "id")).alias("t"))
            .select("language", "title", F.col("t.id").alias("id")))


def _with_counts(pages: DataFrame, per_page: DataFrame) -> DataFrame:
    return (pages.join(per_page, ["language", "id"], "left")
            .select("id", "language", "type", "title", "translation",
                    F.coalesce(F.col("view_count"), F.lit(0)).cast("bigint").alias("view_count")))


def credit_exact(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Views credited by exact title.  Columns: language, id, view_count."""
    return (views_per_title(views).join(credited_by_title(pages), ["language", "title"])
            .groupBy("language", "id").agg(F.sum("views").alias("view_count")))


def page_view_totals(pages: DataFrame, views: DataFrame) -> DataFrame:
    """Each page's views logged under exactly its own title (case-sensitive).

    A title shared by several pages credits the smallest (type, id); other
    pages get 0.  Views logged under redirect aliases are not counted.
    Columns: id, language, type, title, translation, view_count.
    """
    return _with_counts(pages, credit_exact(views, pages))


def title_targets(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Lookup from logged titles to the page that receives their views, one row
    per title key: the page of each exact title, and that of any other title with
    this key.  Among several targets the smallest (type, id) wins.
    Columns: language, key, titles (title, id), key_id."""
    typed = redirects.join(pages.select("language", F.col("id").alias("redirect_id"), "type"), ["language", "redirect_id"])
    return (typed.groupBy("language", "title").agg(F.min(F.struct("type", F.col("redirect_id").alias("id"))).alias("t"))
            .groupBy("language", title_key(F.col("title")).alias("key"))
            .agg(F.collect_list(F.struct("title", "t.id")).alias("titles"), F.min("t")["id"].alias("key_id")))


def credit_targets(views: DataFrame, targets: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Views per page of ``title_targets``: an exact title match first, otherwise
    a title-key match.  ``by`` names further columns of ``views`` to keep apart
    (such as the day).  Columns: language, id, *by, view_count."""
    per_title = views.groupBy("language", "title", *by).agg(F.sum("views").alias("views"))
    exact = F.get(F.filter("titles", lambda t: t["title"] == F.col("title")), F.lit(0))["id"]
    return (per_title.withColumn("key", title_key(F.col("title"))).join(targets, ["language", "key"])
            .select("language", F.coalesce(exact, "key_id").alias("id"), *by, "views")
            .groupBy("language", "id", *by).agg(F.sum("views").alias("view_count")))


def resolve_views(views: DataFrame, pages: DataFrame, redirects: DataFrame,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Views per page after resolving each logged title through the redirect
    table: see ``credit_targets``."""
    return credit_targets(views, title_targets(pages, redirects), by)


def page_view_totals_via_redirects(pages: DataFrame, views: DataFrame,
                                   redirects: DataFrame) -> DataFrame:
    """As ``page_view_totals``, with views of redirect aliases credited to
    their targets.  Columns: id, language, type, title, translation, view_count."""
    return _with_counts(pages, resolve_views(views, pages, redirects))


def top_viewed_pages(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most viewed articles per language, ties by smaller id.

    The rank filter lets Spark cut each partition to its own top ``k`` per
    language before the shuffle, so only k rows per task and language move.
    Columns: language, rank, id, title, translation, view_count.
    """
    w = Window.partitionBy("language").orderBy(F.col("view_count").desc(), F.col("id"))
    return (totals.filter(F.col("type") == 0)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("language", F.col("rank").cast("int"), "id", "title", "translation",
                    "view_count"))


def untranslated_pages(page: DataFrame, langlink: DataFrame, redirect: DataFrame,
                       views: DataFrame) -> DataFrame:
    """English articles with no Chinese link that are not redirect pages, with
    the views of their title.  Columns: page_id, title, view_count."""
    linked = langlink.filter((F.col("ll_lang") == "zh") & (F.col("ll_title") != "")).select(
        F.col("ll_from").alias("page_id"))
    redirected = redirect.filter(F.col("language") == EN).select(F.col("rd_from").alias("page_id"))
    candidates = (page.filter((F.col("language") == EN) & (F.col("page_namespace") == 0))
                  .select("page_id", F.col("page_title").alias("title"))
                  .join(linked, "page_id", "left_anti")
                  .join(redirected, "page_id", "left_anti"))
    en_views = (views_per_title(views.filter(F.col("language") == EN))
                .select("title", F.col("views").alias("view_count")))
    return (candidates.join(en_views, "title", "left")
            .select("page_id", "title",
                    F.coalesce("view_count", F.lit(0)).cast("bigint").alias("view_count")))


def untranslated_popular_pages(untranslated: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most viewed of the ``untranslated_pages``, ranked from 1, ties
    by smaller page id.  Columns: rank, page_id, title, view_count."""
    w = Window.orderBy(F.col("view_count").desc(), F.col("page_id"))
    return (untranslated.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "page_id", "title", "view_count"))


def untranslated_popular_topics(untranslated: DataFrame, memberships: DataFrame, levelled: DataFrame,
                                ancestors: DataFrame, pages: DataFrame) -> DataFrame:
    """The viewed ``untranslated_pages`` and their views per English top-level
    topic, reached by a category of level 1 or through a deeper one's ancestors.
    ``memberships`` (page_id, category_id) are those of the untranslated pages.
    Columns: root_id, title, article_count, view_count."""
    english = F.col("language") == EN
    roots = levelled.filter(english & (F.col("level") == 1)).select(F.col("id").alias("category_id"), F.col("id").alias("root_id"))
    deep = ancestors.filter(english & F.col("l1_category_id").isNotNull()).select(
        F.col("subcategory_id").alias("category_id"), F.col("l1_category_id").alias("root_id"))
    viewed = untranslated.filter(F.col("view_count") > 0)
    topics = memberships.join(roots.unionByName(deep).distinct(), "category_id").select("page_id", "root_id").distinct()
    names = pages.filter(english).select(F.col("id").alias("root_id"), "title")
    return (viewed.select("page_id", "view_count").join(topics, "page_id").groupBy("root_id")
            .agg(F.count("*").alias("article_count"), F.sum("view_count").alias("view_count"))
            .join(names, "root_id", "left").select("root_id", "title", "article_count", "view_count"))


def log_day(file_name):
    """The date in an hourly log file's name (``en-YYYYMMDD-HH0000``), null if
    it holds no valid one."""
    return F.try_to_timestamp(F.regexp_extract(file_name, r"^[a-z]+-([0-9]{8})", 1), F.lit("yyyyMMdd")).cast("date")


def log_hour(file_name):
    """The hour (UTC) in an hourly log file's name, null if it holds no valid one."""
    digits = F.regexp_extract(file_name, r"^[a-z]+-([0-9]{8}-[0-9]{2})", 1)
    return F.try_to_timestamp(F.concat(digits, F.lit("Z")), F.lit("yyyyMMdd-HHX"))


def hourly_changes(per_hour: DataFrame, pages: DataFrame) -> DataFrame:
    """Views per article and hour, and their change from the hour before, which
    counts as 0 if it has no views.  ``per_hour`` (language, id, hour,
    view_count) may hold several rows of an hour; rows without one are left out.
    Columns: language, id, title, hour, view_count, change."""
    sums = (per_hour.filter(F.col("hour").isNotNull()).groupBy("language", "id", "hour")
            .agg(F.sum("view_count").cast("bigint").alias("view_count")))
    hours = Window.partitionBy("language", "id").orderBy("hour")
    just_before = F.lag("hour").over(hours) == F.col("hour") - F.expr("interval 1 hour")
    before = F.when(just_before, F.lag("view_count").over(hours)).otherwise(0)
    articles = pages.filter(F.col("type") == 0).select("language", "id", "title")
    return (sums.withColumn("change", F.col("view_count") - before).join(articles, ["language", "id"])
            .select("language", "id", "title", "hour", "view_count", "change"))


def title_sketches(views_with_file: DataFrame, lg_size: int = 14) -> DataFrame:
    """One sketch (HyperLogLog, 2^``lg_size`` buckets, an error under 1 %) of the
    titles viewed on each day.  Columns: language, day, titles."""
    return (views_with_file.withColumn("day", log_day(F.col("file_name"))).filter(F.col("day").isNotNull())
            .groupBy("language", "day").agg(F.hll_sketch_agg("title", F.lit(lg_size)).alias("titles")))


def distinct_titles_by_period(sketches: DataFrame) -> DataFrame:
    """The estimated number of distinct titles in every period between two days
    with a sketch.  Periods that start together share their work: each day
    widens the sketch of the days before it.
    Columns: language, first_day, last_day, distinct_titles."""
    starts = sketches.select("language", F.col("day").alias("first_day"))
    later = starts.join(sketches, "language").filter(F.col("day") >= F.col("first_day"))
    so_far = Window.partitionBy("language", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return later.select("language", "first_day", F.col("day").alias("last_day"),
                        F.hll_sketch_estimate(F.hll_union_agg("titles").over(so_far)).cast("double").alias("distinct_titles"))


def compare_reader_interest(found: DataFrame, totals: DataFrame) -> DataFrame:
    """Each English article's share of all views beside that of its Chinese
    counterpart.  ``lean`` runs from 1 (only English readers view it) to -1 (only
    Chinese ones), null if nobody does.
    Columns: en_id, en_title, zh_id, zh_title, en_views, zh_views, en_share, zh_share, lean."""
    counts = [totals.filter(F.col("language") == language).select(F.col("id").alias(f"{name}_id"), F.col("view_count").alias(f"{name}_views"))
              for language, name in ((EN, "en"), (1, "zh"))]
    pairs = (found.filter((F.col("language") == EN) & (F.col("type") == 0))
             .select("type", F.col("id").alias("en_id"), F.col("title").alias("en_title"),
                     F.col("translation_id").alias("zh_id"), F.col("translation_title").alias("zh_title"))
             .join(counts[0], "en_id", "left").join(counts[1], "zh_id", "left").fillna(0, ["en_views", "zh_views"]))
    sums = pairs.groupBy("type").agg(F.sum("en_views").alias("en_all"), F.sum("zh_views").alias("zh_all"))
    shares = [F.when(F.col(f"{name}_all") > 0, F.col(f"{name}_views") / F.col(f"{name}_all")).otherwise(0.0).alias(f"{name}_share")
              for name in ("en", "zh")]
    en, zh = F.col("en_share"), F.col("zh_share")
    return (pairs.join(F.broadcast(sums), "type")  # one row: all are articles
            .select("en_id", "en_title", "zh_id", "zh_title", "en_views", "zh_views", *shares)
            .withColumn("lean", F.when(en + zh > 0, (en - zh) / (en + zh))))


def interest_bursts(trend: DataFrame) -> DataFrame:
    """Periods in which an article drew unusually many of its language's views.

    A day gains v * ln 2 - V * ln(1 + s), where the article had v of V views, and
    s of all views in all days: about how much likelier the day is if interest
    has doubled.  Of all sets of days the one with the largest gain is taken,
    less ln(days) for each stretch of days in it.  It is found in one pass over
    the days, which keeps the best set that ends in a burst and the best that
    doesn't.  Ties go to fewer days, then to earlier ones.
    ``trend`` is a ``page_view_trend``.
    Columns: language, id, title, first_day, last_day, view_count, strength."""
    dated = trend.filter(F.col("day").isNotNull())
    per_day = dated.groupBy("language", "day").agg(F.sum("view_count").alias("views"))
    start = Window.partitionBy("language")
    placed = per_day.withColumn("start", F.min("day").over(start)).withColumn("at", F.datediff("day", "start"))

    def by_day(rows: Column, days: Column) -> Column:
        """The views of all days from sorted (at, views) of those that have any."""
        gap = lambda row, i: row["at"] - F.when(i > 0, F.get(rows, i - 1)["at"]).otherwise(-1) - 1
        none = F.lit(0).cast("bigint")
        filled = F.flatten(F.transform(rows, lambda row, i: F.concat(F.array_repeat(none, gap(row, i)), F.array(row["views"]))))
        return F.concat(filled, F.array_repeat(none, days - F.size(filled)))

    # One row per language, with a number for each day.
    languages = (placed.groupBy("language", "start").agg(F.array_sort(F.collect_list(F.struct("at", "views"))).alias("rows"), F.sum("views").alias("all"))
                 .withColumn("days", F.element_at("rows", -1)["at"] + 1)
                 .select("language", "start", "all", "days", by_day(F.col("rows"), F.col("days")).alias("totals")))
    articles = (dated.join(F.broadcast(languages.select("language", "start")), "language")
                .groupBy("language", "id", "title")
                .agg(F.array_sort(F.collect_list(F.struct(F.datediff("day", "start").alias("at"), F.col("view_count").alias("views")))).alias("rows"),
                     F.sum("view_count").alias("own"))
                .join(F.broadcast(languages), "language").withColumn("views", by_day(F.col("rows"), F.col("days"))))
    usual = F.log1p(F.col("own") / F.col("all"))
    gains = F.zip_with("views", "totals", lambda own, total: own * F.lit(math.log(2)) - total * usual)

    # A set of days is (its cost, number of days, its runs), so the least is best.
    kind = "struct<cost:double,size:int,runs:array<struct<first:int,last:int>>>"
    nothing = F.struct(F.lit(0.0), F.lit(0), F.array()).cast(kind)
    impossible = F.struct(F.lit(float("inf")), F.lit(0), F.array()).cast(kind)

    def grown(days: Column, day: Column, runs: Column, fee) -> Column:
        return F.struct((days["cost"] - day["gain"] + fee).alias("cost"), (days["size"] + 1).alias("size"), runs.alias("runs"))

    def step(best: Column, day: Column) -> Column:
        runs, at = best["bursting"]["runs"], day["at"]
        longer = F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))),
                          F.array(F.struct(F.element_at(runs, -1)["first"].alias("first"), at.alias("last"))))
        fresh = F.concat(best["calm"]["runs"], F.array(F.struct(at.alias("first"), at.alias("last"))))
        going_on = F.when(F.size(runs) > 0, grown(best["bursting"], day, longer, 0.0)).otherwise(impossible)
        return F.struct(F.least(best["calm"], best["bursting"]).cast(kind).alias("calm"),
                        F.least(going_on.cast(kind), grown(best["calm"], day, fresh, F.log(F.col("days"))).cast(kind)).alias("bursting"))

    days = F.transform("gains", lambda gain, at: F.struct(gain.alias("gain"), at.alias("at")))
    best = F.aggregate(days, F.struct(nothing.alias("calm"), impossible.alias("bursting")), step,
                       lambda best: F.least(best["calm"], best["bursting"])["runs"])
    length = F.col("run.last") - F.col("run.first") + 1

    def total(column: str, zero: Column) -> Column:
        return F.aggregate(F.slice(column, F.col("run.first") + 1, length), zero, lambda a, b: a + b)

    return (articles.withColumn("gains", gains).withColumn("run", F.explode(best))
            .select("language", "id", "title", F.date_add("start", F.col("run.first")).alias("first_day"),
                    F.date_add("start", F.col("run.last")).alias("last_day"),
                    total("views", F.lit(0).cast("bigint")).alias("view_count"), total("gains", F.lit(0.0)).alias("strength")))


def page_view_trend(views_with_file: DataFrame, pages: DataFrame,
                    redirects: DataFrame) -> DataFrame:
    """Views per bilingual article and day, with alias views credited to
    their targets; days without views give no row.  The day comes from the
    log file's name, so late-arriving files still count for their own day.
    Columns: language, id, title, day, view_count."""
    dated = views_with_file.withColumn("day", log_day(F.col("file_name")))
    per_day = resolve_views(dated, pages, redirects, by=("day",))
    articles = pages.filter(F.col("type") == 0).select("language", "id", "title")
    return (per_day.join(articles, ["language", "id"])
            .select("language", "id", "title", "day", F.col("view_count").cast("bigint")))


def hot_page_list(trend: DataFrame, k: int = TOP_K) -> DataFrame:
    """The trending-page list that ``page_view_trend`` gives: English articles
    that were among the ``k`` most viewed of a day, ties by smaller id, with
    those days.  Columns: page_id, line (``page_id|title|days``)."""
    w = Window.partitionBy("day").orderBy(F.col("view_count").desc(), F.col("id"))
    hot = (trend.filter((F.col("language") == EN) & F.col("day").isNotNull() & (F.col("view_count") > 0))
           .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k))
    days = F.array_join(F.array_sort(F.collect_list(F.date_format("day", "yyyy-MM-dd"))), ",")
    return (hot.groupBy(F.col("id").alias("page_id"), "title").agg(days.alias("days"))
            .select("page_id", F.concat_ws("|", F.col("page_id").cast("string"), F.translate("title", "_", " "), "days").alias("line")))


def approx_distinct_viewed_titles(views_with_file: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct titles per language and day (HyperLogLog++;
    relative standard deviation ``rsd``).  The day is the date in the log
    file's name.  Columns: language, day, distinct_titles."""
    return (views_with_file.withColumn("day", log_day(F.col("file_name")))
            .groupBy("language", "day")
            .agg(F.approx_count_distinct("title", rsd).cast("double").alias("distinct_titles")))


def heavy_viewed_titles(views: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Titles whose summed views exceed ``share`` of their language's views.

    The per-title sums are partial aggregates, so the shuffle carries one row
    per title and task; the language totals are a two-row aggregate of them.
    Columns: language, title, est_views.
    """
    per_title = views_per_title(views)
    totals = per_title.groupBy("language").agg(F.sum("views").alias("total"))
    return (per_title.join(F.broadcast(totals), "language")
            .filter(F.col("views") >= F.col("total") * F.lit(share))
            .select("language", "title", F.col("views").cast("double").alias("est_views")))
