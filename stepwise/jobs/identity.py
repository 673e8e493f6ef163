"""Person identity: linking ids into individuals and finding near-duplicate names.

Both jobs avoid pairing every member of a group with every other: clusters
link the ids of a key with one of them and contract the links round by round,
and near-duplicate names are found through a
deletion index whose keys only collide for names at most one edit apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.people import clean_text, email_usable, full_clean, normalized_email, valid_age
from stepwise.session import checkpoint_root
from stepwise.sources.readers import read_table


def clean_identity(people: DataFrame) -> DataFrame:
    """Distinct (id, email key, name key) facts of people rows with an id."""
    name = full_clean(clean_text(F.col("first_name")), clean_text(F.col("last_name")))
    return people.where(F.col("id").isNotNull()).select(
        "id",
        F.when(email_usable(F.col("email")), normalized_email(F.col("email"))).alias("email_key"),
        F.when(
            name.isNotNull() & F.coalesce(valid_age(F.col("age")), F.lit(False)) & F.col("city").isNotNull(),
            F.to_json(F.struct(name.alias("n"), F.col("age").alias("a"), F.col("city").alias("c"))),
        ).alias("name_key"),
    )


def connected_components(spark: SparkSession, nodes: DataFrame, membership: DataFrame) -> DataFrame:
    """Smallest id of each node's component in the node-key graph.

    ``membership`` has columns (id, key) and is read twice, so it should be
    stored.  The ids of a key are linked with the least of them.  Then every id
    moves to the first of itself and its neighbours in some order, and the links
    move along; what is still linked after that is a smaller graph.  Each order
    serves two rounds: ids around a common neighbour meet in the second.  Orders
    after the first are random, so long chains shrink by a constant factor too.
    """
    checkpoint_root(spark)
    shared = membership.groupBy("key").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("other < last")
    links = membership.join(shared, "key").where("id != other").select("id", "other").distinct().checkpoint()
    moves = []
    while not links.isEmpty():
        order = len(moves) // 2

        def place(name: str) -> F.Column:
            rank = F.xxhash64(name, F.lit(order)) if order else F.lit(0).cast("long")
            return F.struct(rank.alias("rank"), F.col(name).alias("id"))

        both = links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other")))
        first = both.groupBy("id").agg(F.min(place("other")).alias("first"))
        move = first.select("id", F.least("first", place("id"))["id"].alias("to")).checkpoint()
        moves.append(move)
        begins = links.join(move, "id").select(F.col("to").alias("a"), F.col("other").alias("id"))
        ends = begins.join(move, "id").where("a != to")
        links = ends.select(F.least("a", "to").alias("id"), F.greatest("a", "to").alias("other")).distinct().checkpoint()
    if not moves:
        return nodes.select("id", F.col("id").alias("label"))
    # Where each id came to in the end, from the last round back to the first.
    root = moves.pop()
    while moves:
        later = root.select(F.col("id").alias("to"), F.col("to").alias("root"))
        root = moves.pop().join(later, "to", "left").select("id", F.coalesce("root", "to").alias("to")).checkpoint()
    least = root.groupBy("to").agg(F.min("id").alias("label"))
    return nodes.join(root.join(least, "to").select("id", "label"), "id", "left").select("id", F.coalesce("label", "id").alias("label")).checkpoint()


def identity_clusters(spark: SparkSession, people: DataFrame) -> DataFrame:
    """Connected components of ids linked by shared email or name/age/city."""
    checkpoint_root(spark)
    keys = F.array(F.concat(F.lit("e:"), "email_key"), F.concat(F.lit("n:"), "name_key"))
    # Ids without any key stay, with a null.
    facts = clean_identity(people).select("id", F.explode(keys).alias("key")).distinct().checkpoint()
    labels = connected_components(spark, facts.select("id").distinct(), facts.where("key IS NOT NULL"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "id", F.col("label").alias("cluster_id"), "cluster_size"
    )


def person_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids resolved into individuals by shared emails and name/age/city."""
    return identity_clusters(spark, read_table(spark, base_dir, "people"))


def deletion_keys(value: F.Column) -> F.Column:
    """The value itself and every string with one code point removed."""
    dropped = F.transform(
        F.sequence(F.lit(1), F.length(value)),
        lambda i: F.concat(F.substr(value, F.lit(1), i - 1), F.substr(value, i + 1)),
    )
    return F.array_union(F.array(value), dropped)


def near_duplicates(people: DataFrame) -> DataFrame:
    """Pairs of ids whose cleaned names are at most one edit apart, same city and age.

    Each distinct (name, age, city) is indexed under the name and all its
    one-deletion variants.  Two names within one edit share at least one such
    key, so candidates come from an equi-join on (city, age, key) and are then
    checked with a bounded Levenshtein distance.  Only the pairs of names that
    pass are expanded to the ids that have them.
    """
    name = full_clean(clean_text(F.col("first_name")), clean_text(F.col("last_name")))
    # Materialized once: both sides of the self-join read it, and the name
    # cleaning (Python) must not run once per side.
    people = (
        people.where(F.col("id").isNotNull() & F.col("city").isNotNull() & valid_age(F.col("age")))
        .select("id", name.alias("name"), "age", "city")
        .where(F.col("name").isNotNull())
        .distinct()
        .checkpoint()
    )
    facts = ["name", "age", "city"]
    keyed = people.select(*facts).distinct().select(*facts, F.explode(deletion_keys(F.col("name"))).alias("key"))
    other = keyed.withColumnRenamed("name", "other")
    # Both sides are the same large table: a sort-merge join spills if a key
    # is hot, where a broadcast would copy the whole table to every task.
    close = keyed.hint("merge").join(other, ["city", "age", "key"]).where("name < other").select(*facts, "other").distinct()
    close = close.withColumn("distance", F.levenshtein("name", "other", 1)).where(F.col("distance") >= 0)
    # Every two different names were compared once; equal names need no comparison.
    turned = close.select(F.col("other").alias("name"), "age", "city", F.col("name").alias("other"), "distance")
    equal = people.select(*facts).distinct().select(*facts, F.col("name").alias("other"), F.lit(0).alias("distance"))
    close = close.unionByName(turned).unionByName(equal)
    a = people.withColumnRenamed("id", "id_a").join(close, facts)
    b = people.select(F.col("id").alias("id_b"), F.col("name").alias("other"), "age", "city")
    pairs = a.join(b, ["other", "age", "city"]).where(F.col("id_a") < F.col("id_b"))
    return pairs.groupBy("id_a", "id_b").agg(F.min("distance").cast("int").alias("distance"))


def near_duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id pairs with near-identical cleaned names in the same city and age."""
    checkpoint_root(spark)
    return near_duplicates(read_table(spark, base_dir, "people"))
