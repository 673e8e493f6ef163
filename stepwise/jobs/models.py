"""Learned jobs: predicting run failures and grouping templates into families.

Features are built with DataFrame expressions and the models are Spark ML
estimators, so training and scoring are distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.jobs.run_log import run_states
from stepwise.jobs.templates import FUNCTION_CALL_PATTERN, SINGLE_QUOTED_PATTERN, bind_requests
from stepwise.operators.skew import skew_split_join
from stepwise.plans.catalog import parse_templates
from stepwise.session import checkpoint_root
from stepwise.sources.readers import read_table

OPERATIONS = ["Select", "Filter", "Map", "Reduce", "Join", "Merge"]


def template_features(templates: DataFrame) -> DataFrame:
    """Per template: validity, step counts by operation, disabled steps, datasets."""
    parsed = parse_templates(templates)
    ops = [
        F.expr(f"coalesce(size(filter(steps, s -> s.operation = '{op}')), 0)").cast("double").alias(f"n_{op.lower()}")
        for op in OPERATIONS
    ]
    return parsed.select(
        F.col("id").alias("template_id"),
        F.col("valid").cast("double").alias("t_valid"),
        F.coalesce(F.col("n_steps"), F.lit(0)).cast("double").alias("t_steps"),
        F.expr("coalesce(size(filter(steps, s -> s.enabled = false)), 0)").cast("double").alias("t_disabled"),
        F.coalesce(F.size("sources"), F.lit(0)).cast("double").alias("t_sources"),
        F.coalesce(F.size("sinks"), F.lit(0)).cast("double").alias("t_sinks"),
        *ops,
    )


def request_features(runs: DataFrame, templates: DataFrame) -> DataFrame:
    """Features of a run request known before it runs, plus its binding status."""
    bound = bind_requests(runs, templates).select("run_id", "status", "missing")
    readable = "('csv', 'json', 'parquet', 'orc', 'xml', 'text')"
    base = runs.select(
        "run_id",
        "template_id",
        "requested_at",
        F.size("source_files").cast("double").alias("n_source_files"),
        F.size("sink_files").cast("double").alias("n_sink_files"),
        F.expr(f"size(filter(source_files, b -> lower(regexp_extract(b.path, '\\\\.([^./]*)$', 1)) NOT IN {readable}))")
        .cast("double")
        .alias("n_odd_sources"),
        F.expr(f"size(filter(sink_files, b -> lower(regexp_extract(b.path, '\\\\.([^./]*)$', 1)) NOT IN {readable}))")
        .cast("double")
        .alias("n_odd_sinks"),
        F.expr("size(filter(source_files, b -> b.path LIKE 'outputs/%'))").cast("double").alias("n_chained"),
        F.size(F.array_intersect("source_files.path", "sink_files.path")).cast("double").alias("n_overwrite"),
        F.hour("requested_at").cast("double").alias("hour"),
    )
    feats = skew_split_join(base, template_features(templates), "template_id", "left").na.fill(0.0)
    return feats.join(bound, "run_id").withColumn("n_missing", F.size("missing").cast("double"))


FEATURE_COLUMNS = [
    "n_source_files",
    "n_sink_files",
    "n_odd_sources",
    "n_odd_sinks",
    "n_chained",
    "n_overwrite",
    "hour",
    "t_valid",
    "t_steps",
    "t_disabled",
    "t_sources",
    "t_sinks",
    *[f"n_{op.lower()}" for op in OPERATIONS],
    "n_missing",
]


def failure_model(runs: DataFrame, templates: DataFrame, events: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Train a failure classifier on earlier runs and score every request.

    Labels come from finished runs (failed or succeeded); runs still running
    are scored but not used for training.  The split is by request time: the
    earliest ``train_share`` of finished runs train the model, the rest are
    held out.  Output: ``run_id, requested_at, split, label, p_fail,
    predicted``.
    """
    checkpoint_root(runs.sparkSession)
    outcome = run_states(events.distinct()).select("run_id", "outcome")
    data = request_features(runs, templates).join(outcome, "run_id", "left")
    data = data.withColumn(
        "label",
        F.when(F.col("outcome") == "failed", 1.0).when(F.col("outcome") == "succeeded", 0.0),
    )
    micros = F.unix_micros(F.col("requested_at").cast("timestamp"))
    cutoff = data.where(F.col("label").isNotNull()).agg(F.percentile_approx(micros, train_share)).first()[0]
    # Materialize the features once: the optimizer makes many passes over them.
    data = data.withColumn(
        "split",
        F.when(F.col("label").isNull(), "unlabeled").when(micros <= F.lit(cutoff), "train").otherwise("test"),
    ).checkpoint()
    status = StringIndexer(inputCol="status", outputCol="status_idx", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*FEATURE_COLUMNS, "status_idx"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[status, assembler, scaler, lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "run_id",
        "requested_at",
        "split",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_fail"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def run_failure_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure probability of every run request from a model trained on earlier runs."""
    checkpoint_root(spark)
    return failure_model(
        read_table(spark, base_dir, "runs"),
        read_table(spark, base_dir, "templates"),
        read_table(spark, base_dir, "run_events"),
    )


def template_families(templates: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster templates by their mix of operations and called SQL functions.

    Each template with a step list becomes a bag of tokens (``op:Map``,
    ``fn:concat``, ...); token counts are scaled and clustered with k-means.
    Output: ``id, family, n_steps, operations, functions``, where
    ``operations`` and ``functions`` are the template's distinct tokens.
    """
    parsed = parse_templates(templates).where("has_steps_list")
    texts = F.expr(
        "flatten(transform(steps, s -> concat(array(s.condition, s.expression), coalesce(s.aggregations, array()))))"
    )
    calls = F.transform(
        F.filter(texts, lambda t: t.isNotNull()),
        lambda t: F.regexp_extract_all(F.regexp_replace(t, SINGLE_QUOTED_PATTERN, " "), F.lit(FUNCTION_CALL_PATTERN), 1),
    )
    tokens = parsed.select(
        "id",
        F.size("steps").alias("n_steps"),
        F.array_sort(F.array_distinct(F.transform("steps", lambda s: F.coalesce(s["operation"], F.lit("?"))))).alias(
            "operations"
        ),
        F.array_sort(F.array_distinct(F.transform(F.flatten(calls), F.lower))).alias("functions"),
        F.concat(
            F.transform("steps", lambda s: F.concat(F.lit("op:"), F.coalesce(s["operation"], F.lit("?")))),
            F.transform(F.flatten(calls), lambda f: F.concat(F.lit("fn:"), F.lower(f))),
        ).alias("tokens"),
    )
    cv = CountVectorizer(inputCol="tokens", outputCol="counts", minDF=1.0)
    scaler = StandardScaler(inputCol="counts", outputCol="features", withMean=False)
    km = KMeans(featuresCol="features", predictionCol="family", k=k, seed=seed)
    model = Pipeline(stages=[cv, scaler, km]).fit(tokens)
    return model.transform(tokens).select(
        "id", F.col("family").cast("int").alias("family"), F.col("n_steps").cast("int").alias("n_steps"), "operations", "functions"
    )


def template_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Families of stored templates by operations and functions used."""
    return template_families(read_table(spark, base_dir, "templates"))
