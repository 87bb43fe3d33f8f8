"""Articles related by the categories they share.

A large category would relate each of its articles to all others, so no pairs
are made within a category.  Articles with the same categories have the same
relatives and are searched for once.  Among the articles that hold a given set
of categories, those with the fewest further categories are the most similar to
any article that shares just this set.  So an article finds all of its k nearest
among the k + 1 smallest holders of each subset of its categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duowiki.session import materialise

EN, ZH = 0, 1
MOST_SUBSETS_OF = 10  # categories; those beyond are compared one by one


def article_categories(found: DataFrame, memberships: DataFrame, translated_edges: DataFrame) -> DataFrame:
    """The English ids of all categories that either edition puts an English
    article in.  Columns: id, categories (sorted)."""
    articles = found.filter((F.col("language") == EN) & (F.col("type") == 0)).select("id", "translation_id")
    own = memberships.filter(F.col("language") == EN).select(F.col("page_id").alias("id"), "category_id")
    other = translated_edges.filter(F.col("language") == ZH).select(
        F.col("page_id").alias("translation_id"), F.col("category_translation_id").alias("category_id"))
    held = own.join(articles.select("id"), "id", "left_semi").unionByName(
        articles.join(other, "translation_id").select("id", "category_id"))
    return held.groupBy("id").agg(F.sort_array(F.collect_set("category_id")).alias("categories"))


def _subsets(categories: Column):
    """All subsets of a sorted list but the empty one."""
    every = F.aggregate(categories, F.expr("array(cast(array() as array<bigint>))"),
                        lambda made, c: F.concat(made, F.transform(made, lambda s: F.concat(s, F.array(c)))))
    return F.filter(every, lambda s: F.size(s) > 0)


def _first(rows: DataFrame, n: int, key: str, *order) -> DataFrame:
    """The first ``n`` rows of each key.  Spark drops most others before it
    moves any, so a frequent key needs no large task."""
    return rows.withColumn("_at", F.row_number().over(Window.partitionBy(key).orderBy(*order))).filter(F.col("_at") <= n).drop("_at")


def _rarest(sets: DataFrame) -> DataFrame:
    """The categories that sets of more than ``MOST_SUBSETS_OF`` hold beyond that
    many, those in the fewest sets.  Columns: set_id, rarest."""
    held = sets.select(F.explode("categories").alias("category_id")).groupBy("category_id").agg(F.count("*").alias("n"))
    beyond = F.count("*").cast("int") - MOST_SUBSETS_OF
    return (sets.filter(F.col("size") > MOST_SUBSETS_OF).select("set_id", F.explode("categories").alias("category_id"))
            .join(held, "category_id").groupBy("set_id")
            .agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "category_id"))), F.lit(1), beyond).alias("r"))
            .select("set_id", F.col("r.category_id").alias("rarest")))


def related_articles(articles: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other articles of ``articles`` (id, categories) with the highest
    Jaccard similarity of their categories to each one; ties go to more shared
    categories, then to the smaller id.  Articles that share no category are not
    related.  ``titles`` has the title of each id.

    Articles with more than ``MOST_SUBSETS_OF`` categories have too many subsets.
    Only subsets of their most frequent categories are made; in each of the others,
    which are small, they meet all its articles.
    Columns: id, rank, related_id, related_title, shared_count, similarity.
    """
    articles = materialise(articles)
    # A set of categories goes by the smallest id of its articles.
    members = materialise(_first(articles, k + 1, "categories", "id")
                          .withColumn("set_id", F.min("id").over(Window.partitionBy("categories")))
                          .withColumn("size", F.size("categories")))
    is_set = F.col("id") == F.col("set_id")
    rarest = materialise(_rarest(members.filter(is_set)))

    frequent = F.when(F.col("rarest").isNull(), F.col("categories")).otherwise(F.array_except("categories", "rarest"))
    subsets = members.join(rarest, "set_id", "left").select("id", "set_id", "size", F.explode(_subsets(frequent)).alias("subset"))
    holders = (_first(subsets, k + 1, "subset", "size", "id").groupBy("subset")
               .agg(F.collect_list(F.struct("id", "size")).alias("holders")).filter(F.size("holders") > 1))
    by_subset = (subsets.filter(is_set).select("set_id", "size", "subset").join(holders, "subset")
                 .select("set_id", "size", F.size("subset").alias("shared_count"), "holders"))

    member = F.struct("id", "set_id", "size", "categories")
    one = members.join(rarest, "set_id").select(member.alias("one"), F.explode("rarest").alias("category_id"))
    other = members.select(member.alias("other"), F.explode("categories").alias("category_id"))
    both_ways = F.array(F.struct(F.col("one").alias("own"), F.col("other").alias("met")),
                        F.struct(F.col("other").alias("own"), F.col("one").alias("met")))
    by_category = (one.join(other, "category_id").select(F.explode(both_ways).alias("p")).select("p.*")
                   .filter(F.col("own.id") == F.col("own.set_id"))
                   .select("own.set_id", "own.size", F.size(F.array_intersect("own.categories", "met.categories")).alias("shared_count"),
                           F.array(F.struct("met.id", "met.size")).alias("holders")))

    # Lists of holders move once; all that follows stays with their set.
    similarity = F.col("shared_count") / (F.col("size") + F.col("other_size") - F.col("shared_count"))
    scored = (by_subset.unionByName(by_category).repartition("set_id")
              .select("set_id", "size", "shared_count", F.explode("holders").alias("h"))
              .groupBy("set_id", "size", F.col("h.id").alias("id"), F.col("h.size").alias("other_size"))
              .agg(F.max("shared_count").cast("bigint").alias("shared_count")).withColumn("similarity", similarity))
    order = F.struct((-F.col("similarity")).alias("a"), (-F.col("shared_count")).alias("b"), F.col("id").alias("related_id"),
                     "shared_count", "similarity")
    nearest = (_first(scored, k + 1, "set_id", F.desc("similarity"), F.desc("shared_count"), "id")
               .groupBy("set_id").agg(F.sort_array(F.collect_list(order)).alias("nearest")))
    others_first = F.slice(F.filter("nearest", lambda n: n["related_id"] != F.col("id")), 1, k)
    return (articles.join(members.filter(is_set).select("categories", "set_id"), "categories").select("id", "set_id")
            .join(nearest, "set_id").select("id", F.posexplode(others_first).alias("at", "n"))
            .select("id", (F.col("at") + 1).alias("rank"), "n.related_id", "n.shared_count", "n.similarity")
            .join(titles.select(F.col("id").alias("related_id"), F.col("title").alias("related_title")), "related_id")
            .select("id", "rank", "related_id", "related_title", "shared_count", "similarity"))
