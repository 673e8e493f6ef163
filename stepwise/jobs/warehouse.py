"""Step pipelines over the order warehouse tables, one per operator.

Each job is written the way a user of the service writes a pipeline: named
sources, a list of steps with Spark SQL expressions, and sinks.  Together
they exercise every step type, every join type, the reader and writer
formats and the expression families, on the ``customer``, ``orders``,
``lineitem``, ``part``, ``events``, ``documents`` and ``labels`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.plans.pipeline import apply_steps, bind_template, run_pipeline
from stepwise.session import scratch_dir
from stepwise.sources.readers import CSV_READ_OPTIONS, read_source, read_table
from stepwise.sources.writers import CSV_WRITE_OPTIONS, export_single_file, write_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _run(steps: list[dict], tables: dict[str, DataFrame], output: str) -> DataFrame:
    return apply_steps(steps, tables)[output]


# ------------------------------------------------------------ pipelines

SEGMENT_REVENUE_STEPS = [
    {"operation": "Filter", "input": "orders", "condition": "o_orderstatus = 'F'", "output": "finished"},
    {"operation": "Map", "input": "finished", "new_column": "c_custkey", "expression": "o_custkey", "output": "keyed"},
    {"operation": "Join", "left": "keyed", "right": "customer", "on": "c_custkey", "how": "inner", "output": "joined"},
    {
        "operation": "Reduce",
        "input": "joined",
        "group_by": ["c_mktsegment"],
        "aggregation": {"n_orders": "count(*)", "revenue": "CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE)"},
        "output": "by_segment",
    },
]


def segment_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished orders joined to customers, counted and summed per market segment."""
    sources = [
        {"name": "orders", "format": "parquet", "path": _path(base_dir, "orders"), "options": {}},
        {"name": "customer", "format": "parquet", "path": _path(base_dir, "customer"), "options": {}},
    ]
    ns = run_pipeline(spark, {"sources": sources, "transformations": SEGMENT_REVENUE_STEPS, "sinks": []})
    return ns["by_segment"]


SEGMENT_REVENUE_SQL = """
SELECT c_mktsegment, count(*) AS n_orders, CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey WHERE o_orderstatus = 'F' GROUP BY c_mktsegment
"""

NAME_SLICE_STEPS = [
    {"operation": "Map", "input": "customer", "new_column": "label", "expression": "concat(c_name, ' ', c_mktsegment)", "output": "labelled"},
    {"operation": "Map", "input": "labelled", "new_column": "label_upper", "expression": "upper(label)", "output": "shouted"},
    {"operation": "Filter", "input": "shouted", "condition": "c_acctbal > 1000", "output": "rich"},
]


def customer_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derive a label and its upper-case form, keep balances over 1000."""
    return _run(NAME_SLICE_STEPS, {"customer": _t(spark, base_dir, "customer")}, "rich")


CUSTOMER_LABELS_SQL = """
SELECT *, c_name || ' ' || c_mktsegment AS label, upper(c_name || ' ' || c_mktsegment) AS label_upper
FROM customer WHERE c_acctbal > 1000
"""


def order_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders read as a named source, three columns in a new order."""
    src = read_source(spark, "parquet", _path(base_dir, "orders"), {"mergeSchema": "false"})
    steps = [{"operation": "Select", "input": "orders", "columns": ["o_totalprice", "o_orderkey", "o_custkey"], "output": "picked"}]
    return _run(steps, {"orders": src}, "picked")


ORDER_COLUMNS_SQL = "SELECT o_totalprice, o_orderkey, o_custkey FROM orders"


def _round_trip(spark: SparkSession, df: DataFrame, fmt: str, label: str, write_opts=None, read_opts=None) -> DataFrame:
    path = scratch_dir(spark, label)
    write_table(df, fmt, path, write_opts or {})
    return read_source(spark, fmt, path, read_opts or {}, schema=df.schema)


def customer_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers written as CSV and read back with a header and inferred types."""
    path = scratch_dir(spark, "customer-csv")
    write_table(_t(spark, base_dir, "customer"), "csv", path, CSV_WRITE_OPTIONS)
    return read_source(spark, "csv", path, {"header": "true", "inferSchema": "true"})


def customer_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers through JSON Lines and back."""
    return _round_trip(spark, _t(spark, base_dir, "customer"), "json", "customer-json")


def customer_orc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers through ORC and back."""
    return _round_trip(spark, _t(spark, base_dir, "customer"), "orc", "customer-orc")


def nation_text_and_xml(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nations through XML (one element per row) and their names through text, joined back."""
    nation = _t(spark, base_dir, "nation")
    xml = _round_trip(spark, nation, "xml", "nation-xml", {"rowTag": "nation"}, {"rowTag": "nation"})
    path = scratch_dir(spark, "nation-text")
    write_table(nation.select("n_name"), "text", path)
    names = read_source(spark, "text", path).withColumnRenamed("value", "n_name")
    return xml.join(names, "n_name", "left_semi").select("n_nationkey", "n_name", "n_regionkey")


def nation_by_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nations written and read in the formats named by path extensions."""
    nation = _t(spark, base_dir, "nation")
    folder = scratch_dir(spark, "by-extension")
    from stepwise.sources.readers import format_from_path

    out = None
    for name in ("nation.csv", "nation.JSON", "nation.jsonl", "nation.orc", "nation.parquet"):
        fmt = format_from_path(name)
        opts = {"header": "true"} if fmt == "csv" else {}
        write_table(nation, fmt, f"{folder}/{name}", opts)
        back = read_source(spark, fmt, f"{folder}/{name}", opts, schema=nation.schema).withColumn("fmt", F.lit(fmt))
        out = back if out is None else out.unionByName(back)
    return out


NATION_BY_EXTENSION_SQL = """
SELECT nation.*, t.f AS fmt FROM nation, (VALUES ('csv'), ('json'), ('json'), ('orc'), ('parquet')) t(f)
"""


def events_written_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events written twice to CSV, JSON, ORC, XML and Parquet sinks; only the second remains."""
    events = _t(spark, base_dir, "events")
    first, second = events.where(F.col("value") < 0), events
    out = None
    for fmt, opts, ropts in (
        ("csv", CSV_WRITE_OPTIONS, CSV_READ_OPTIONS),
        ("json", {"timestampNTZFormat": CSV_READ_OPTIONS["timestampNTZFormat"]}, {"timestampNTZFormat": CSV_READ_OPTIONS["timestampNTZFormat"]}),
        ("orc", {}, {}),
        ("xml", {"rowTag": "event", "timestampNTZFormat": CSV_READ_OPTIONS["timestampNTZFormat"]}, {"rowTag": "event", "timestampNTZFormat": CSV_READ_OPTIONS["timestampNTZFormat"]}),
        ("parquet", {}, {}),
    ):
        path = scratch_dir(spark, f"events-{fmt}")
        write_table(first, fmt, path, opts)
        write_table(second, fmt, path, opts)
        back = read_source(spark, fmt, path, ropts, schema=events.schema).withColumn("fmt", F.lit(fmt))
        out = back if out is None else out.unionByName(back)
    return out


EVENTS_WRITTEN_TWICE_SQL = """
SELECT events.*, t.f AS fmt FROM events, (VALUES ('csv'), ('json'), ('orc'), ('xml'), ('parquet')) t(f)
"""


def order_status_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per status exported as one CSV file, read back from that file."""
    summary = _t(spark, base_dir, "orders").groupBy("o_orderstatus").agg(F.count(F.lit(1)).alias("n_orders"))
    target = f"{scratch_dir(spark, 'status-export')}/status.csv"
    export_single_file(spark, summary, "csv", target, CSV_WRITE_OPTIONS)
    return read_source(spark, "csv", target, CSV_READ_OPTIONS, schema=summary.schema)


ORDER_STATUS_EXPORT_SQL = "SELECT o_orderstatus, count(*) AS n_orders FROM orders GROUP BY 1"


def customer_csv_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers as CSV text converted to JSON objects with every value a string."""
    path = scratch_dir(spark, "customer-csv-text")
    write_table(_t(spark, base_dir, "customer"), "csv", path, CSV_WRITE_OPTIONS)
    as_text = read_source(spark, "csv", path, {"header": "true", "multiLine": "true", "escape": '"'})
    out = scratch_dir(spark, "customer-json-text")
    write_table(as_text, "json", out, {"ignoreNullFields": "false"})
    schema = ", ".join(f"{c} string" for c in as_text.columns)
    return read_source(spark, "json", out, {}, schema=schema)


CUSTOMER_CSV_TO_JSON_SQL = """
SELECT CAST(c_custkey AS VARCHAR) AS c_custkey, c_name, CAST(c_nationkey AS VARCHAR) AS c_nationkey,
       CAST(c_acctbal AS VARCHAR) AS c_acctbal, c_mktsegment FROM customer
"""

NESTED_STEPS = [
    {"operation": "Map", "input": "events", "new_column": "p", "expression": "from_json(props, 'k INT')", "output": "parsed"},
    {"operation": "Select", "input": "parsed", "columns": ["event_id", "event_type", "p.*"], "output": "expanded"},
    {"operation": "Map", "input": "expanded", "new_column": "k_from_path", "expression": "get_json_object(concat('{\"k\":', k, '}'), '$.k')", "output": "out"},
]


def event_props(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event properties parsed into a struct and expanded into columns."""
    return _run(NESTED_STEPS, {"events": _t(spark, base_dir, "events")}, "out")


def embedding_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """First four embedding values, vector length and a map of label to id."""
    steps = [
        {"operation": "Map", "input": "emb", "new_column": "head", "expression": "slice(embedding, 1, 4)", "output": "a"},
        {"operation": "Map", "input": "a", "new_column": "dims", "expression": "size(embedding)", "output": "b"},
        {"operation": "Map", "input": "b", "new_column": "first", "expression": "element_at(embedding, 1)", "output": "c"},
        {"operation": "Map", "input": "c", "new_column": "tag", "expression": "map_keys(map(concat('l', coalesce(CAST(label AS STRING), 'none')), vec_id))[0]", "output": "d"},
        {"operation": "Select", "input": "d", "columns": ["vec_id", "head", "dims", "first", "tag"], "output": "out"},
    ]
    return _run(steps, {"emb": _t(spark, base_dir, "embeddings")}, "out")


EVENT_PROPS_SQL = """
SELECT event_id, event_type, CAST(json_extract(props, '$.k') AS INTEGER) AS k,
       CAST(CAST(json_extract(props, '$.k') AS INTEGER) AS VARCHAR) AS k_from_path FROM events
"""


def big_order_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with an order above 490,000, through an IN subquery in a Filter.

    Steps' tables are not SQL views, so the subquery reads the orders file by
    path; Catalyst turns the IN subquery into a semi join.
    """
    orders = _path(base_dir, "orders")
    cond = f"c_custkey IN (SELECT o_custkey FROM parquet.`{orders}` WHERE o_totalprice > 490000)"
    steps = [{"operation": "Filter", "input": "customer", "condition": cond, "output": "big"}]
    return _run(steps, {"customer": _t(spark, base_dir, "customer")}, "big")


BIG_ORDER_CUSTOMERS_SQL = """
SELECT * FROM customer WHERE c_custkey IN (SELECT o_custkey FROM orders WHERE o_totalprice > 490000)
"""


def balance_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace c_acctbal in place with a band label."""
    steps = [{
        "operation": "Map", "input": "customer", "new_column": "c_acctbal",
        "expression": "CASE WHEN c_acctbal < 0 THEN 'negative' WHEN c_acctbal < 5000 THEN 'low' ELSE 'high' END",
        "output": "banded",
    }]
    return _run(steps, {"customer": _t(spark, base_dir, "customer")}, "banded")


BALANCE_BANDS_SQL = """
SELECT c_custkey, c_name, c_nationkey,
       CASE WHEN c_acctbal < 0 THEN 'negative' WHEN c_acctbal < 5000 THEN 'low' ELSE 'high' END AS c_acctbal,
       c_mktsegment FROM customer
"""


def line_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arithmetic, safe division, rounding, casts and conditionals on line items."""
    steps = [
        {"operation": "Map", "input": "li", "new_column": "unit_price", "expression": "round(try_divide(l_extendedprice, l_quantity), 2)", "output": "a"},
        {"operation": "Map", "input": "a", "new_column": "disc_ratio", "expression": "try_divide(l_discount, l_tax)", "output": "b"},
        {"operation": "Map", "input": "b", "new_column": "big", "expression": "l_quantity >= 25", "output": "c"},
        {"operation": "Map", "input": "c", "new_column": "qty", "expression": "try_cast(l_quantity AS INT)", "output": "d"},
        {"operation": "Select", "input": "d", "columns": ["l_orderkey", "l_linenumber", "unit_price", "disc_ratio", "big", "qty"], "output": "out"},
    ]
    return _run(steps, {"li": _t(spark, base_dir, "lineitem")}, "out")


def part_name_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word of each part name (Map with explode)."""
    steps = [
        {"operation": "Map", "input": "part", "new_column": "word", "expression": "explode(split(p_name, ' '))", "output": "words"},
        {"operation": "Select", "input": "words", "columns": ["p_partkey", "word"], "output": "out"},
    ]
    return _run(steps, {"part": _t(spark, base_dir, "part")}, "out")


PART_NAME_WORDS_SQL = "SELECT p_partkey, unnest(string_split(p_name, ' ')) AS word FROM part"


def _doc_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    docs = _t(spark, base_dir, "documents").select("doc_id", "lang", "source", "n_chars")
    steps = [{"operation": "Join", "left": "docs", "right": "labels", "on": "doc_id", "how": how, "output": "joined"}]
    return _run(steps, {"docs": docs, "labels": _t(spark, base_dir, "labels")}, "joined")


def documents_left_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with their labels, keeping unlabeled documents."""
    return _doc_join(spark, base_dir, "left")


def _run_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    runs = _t(spark, base_dir, "runs").select("template_id", "run_id", "requested_by")
    steps = [
        {"operation": "Map", "input": "templates", "new_column": "template_id", "expression": "id", "output": "named"},
        {"operation": "Select", "input": "named", "columns": ["template_id", "name"], "output": "names"},
        {"operation": "Join", "left": "runs", "right": "names", "on": "template_id", "how": how, "output": "joined"},
    ]
    return _run(steps, {"runs": runs, "templates": _t(spark, base_dir, "templates")}, "joined")


def runs_of_all_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every template with its runs, those never run once (right join)."""
    return _run_join(spark, base_dir, "right")


def all_runs_and_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """All runs and templates, matched where possible (full join)."""
    return _run_join(spark, base_dir, "full")


def labelled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that have a label (semi join)."""
    return _doc_join(spark, base_dir, "semi")


def unlabelled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without a label (anti join)."""
    return _doc_join(spark, base_dir, "anti")


_DOCS = "(SELECT doc_id, lang, source, n_chars FROM documents)"
DOCUMENTS_LEFT_LABELS_SQL = f"SELECT d.doc_id, lang, source, n_chars, quality, toxic FROM {_DOCS} d LEFT JOIN labels l ON d.doc_id = l.doc_id"
RUNS_OF_ALL_TEMPLATES_SQL = "SELECT t.id AS template_id, run_id, requested_by, name FROM runs r RIGHT JOIN templates t ON r.template_id = t.id"
ALL_RUNS_AND_TEMPLATES_SQL = "SELECT coalesce(template_id, t.id) AS template_id, run_id, requested_by, name FROM runs r FULL JOIN templates t ON r.template_id = t.id"
LABELLED_DOCUMENTS_SQL = f"SELECT * FROM {_DOCS} d WHERE doc_id IN (SELECT doc_id FROM labels)"
UNLABELLED_DOCUMENTS_SQL = f"SELECT * FROM {_DOCS} d WHERE doc_id NOT IN (SELECT doc_id FROM labels)"

PRICING_STEPS = [
    {"operation": "Map", "input": "li", "new_column": "charge", "expression": "l_extendedprice * (1 - l_discount) * (1 + l_tax)", "output": "a"},
    {
        "operation": "Reduce",
        "input": "a",
        "group_by": ["l_returnflag", "l_linestatus"],
        "aggregation": {
            "sum_qty": "sum(l_quantity)",
            "sum_base": "CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DOUBLE)",
            "avg_disc": "avg(l_discount)",
            "min_qty": "min(l_quantity)",
            "max_qty": "max(l_quantity)",
            "n_lines": "count(*)",
        },
        "output": "summary",
    },
]


def pricing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line item pricing summary per return flag and line status."""
    return _run(PRICING_STEPS, {"li": _t(spark, base_dir, "lineitem")}, "summary")


PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus, sum(l_quantity) AS sum_qty,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS sum_base, avg(l_discount) AS avg_disc,
       min(l_quantity) AS min_qty, max(l_quantity) AS max_qty, count(*) AS n_lines
FROM lineitem GROUP BY 1, 2
"""


def lineitem_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of totals over all line items (Reduce without keys)."""
    steps = [{"operation": "Reduce", "input": "li", "group_by": [], "aggregation": {"n": "count(*)", "qty": "sum(l_quantity)", "first_ship": "min(l_shipdate)"}, "output": "t"}]
    return _run(steps, {"li": _t(spark, base_dir, "lineitem")}, "t")


LINEITEM_TOTALS_SQL = "SELECT count(*) AS n, sum(l_quantity) AS qty, min(l_shipdate) AS first_ship FROM lineitem"


def lineitem_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filtered counts, median, spread, correlation and arg-max per return flag."""
    steps = [{
        "operation": "Reduce",
        "input": "li",
        "group_by": ["l_returnflag"],
        "aggregation": {
            "n_big": "count(*) FILTER (WHERE l_quantity > 40)",
            "n_disc": "count_if(l_discount > 0.05)",
            "median_qty": "percentile(l_quantity, 0.5)",
            "sd_price": "stddev(l_extendedprice)",
            "corr_qty_price": "corr(l_quantity, l_extendedprice)",
            "top_order": "max_by(l_orderkey, struct(l_extendedprice, l_orderkey, l_linenumber))",
            "statuses": "array_sort(collect_set(l_linestatus))",
        },
        "output": "stats",
    }]
    return _run(steps, {"li": _t(spark, base_dir, "lineitem")}, "stats")


LINEITEM_STATISTICS_SQL = """
SELECT l_returnflag, count(*) FILTER (WHERE l_quantity > 40) AS n_big, count(*) FILTER (WHERE l_discount > 0.05) AS n_disc,
       quantile_cont(l_quantity, 0.5) AS median_qty, stddev_samp(l_extendedprice) AS sd_price,
       corr(l_quantity, l_extendedprice) AS corr_qty_price,
       arg_max(l_orderkey, (l_extendedprice IS NOT NULL, coalesce(l_extendedprice, 0), l_orderkey,
                            l_linenumber IS NOT NULL, coalesce(l_linenumber, 0))) AS top_order,
       list_sort(list_distinct(list(l_linestatus))) AS statuses
FROM lineitem GROUP BY 1
"""


def users_per_event_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact and approximate distinct users per event type.

    Both count distinct values, so users are made distinct first and there is one
    sketch per event type; otherwise Spark keeps a sketch for every user of it.
    """
    steps = [{"operation": "Reduce", "input": "ev", "group_by": ["event_type"], "aggregation": {"n_users": "count(DISTINCT user_id)", "n_users_est": "approx_count_distinct(DISTINCT user_id, 0.01)"}, "output": "u"}]
    return _run(steps, {"ev": _t(spark, base_dir, "events")}, "u")


TOP_ORDER_STEPS = [
    {"operation": "Map", "input": "orders", "new_column": "rk", "expression": "row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey)", "output": "ranked"},
    {"operation": "Filter", "input": "ranked", "condition": "rk <= 3", "output": "top"},
    {"operation": "Select", "input": "top", "columns": ["o_custkey", "rk", "o_orderkey", "o_totalprice"], "output": "out"},
]


def top_orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three largest orders per customer (rank in a Map, then a Filter)."""
    return _run(TOP_ORDER_STEPS, {"orders": _t(spark, base_dir, "orders")}, "out")


TOP_ORDERS_PER_CUSTOMER_SQL = """
SELECT o_custkey, CAST(rk AS INTEGER) AS rk, o_orderkey, o_totalprice FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey) AS rk FROM orders)
WHERE rk <= 3
"""


def user_event_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous event type and running event count per user."""
    steps = [
        {"operation": "Map", "input": "ev", "new_column": "prev_type", "expression": "lag(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props)", "output": "a"},
        {"operation": "Map", "input": "a", "new_column": "n_so_far", "expression": "count(*) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)", "output": "b"},
        {"operation": "Select", "input": "b", "columns": ["user_id", "event_id", "ts", "prev_type", "n_so_far"], "output": "out"},
    ]
    return _run(steps, {"ev": _t(spark, base_dir, "events")}, "out")


USER_EVENT_FRAMES_SQL = """
SELECT user_id, event_id, ts, lag(event_type) OVER w AS prev_type, count(*) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_so_far
FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, event_type NULLS FIRST,
                               value NULLS FIRST, props NULLS FIRST)
"""


def hourly_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per hour bucket (tumbling windows as a Map then a Reduce)."""
    steps = [
        {"operation": "Map", "input": "ev", "new_column": "hour", "expression": "date_trunc('hour', ts)", "output": "a"},
        {"operation": "Reduce", "input": "a", "group_by": ["hour"], "aggregation": {"n": "count(*)", "users": "count(DISTINCT user_id)"}, "output": "h"},
    ]
    return _run(steps, {"ev": _t(spark, base_dir, "events")}, "h")


HOURLY_EVENTS_SQL = "SELECT date_trunc('hour', ts) AS hour, count(*) AS n, count(DISTINCT user_id) AS users FROM events GROUP BY 1"


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-minute inactivity sessions per user (session windows in a Map, then a Reduce).

    Events without a time belong to no session; they are counted per user in
    a row whose start is NULL, so no event is lost.
    """
    steps = [
        {"operation": "Map", "input": "ev", "new_column": "s", "expression": "session_window(ts, '1799999999 microseconds')", "output": "a"},
        {"operation": "Reduce", "input": "a", "group_by": ["user_id", "s"], "aggregation": {"n": "count(*)"}, "output": "b"},
        {"operation": "Map", "input": "b", "new_column": "start", "expression": "CAST(s.start AS TIMESTAMP_NTZ)", "output": "c"},
        {"operation": "Select", "input": "c", "columns": ["user_id", "start", "n"], "output": "out"},
    ]
    events = _t(spark, base_dir, "events")
    sessions = _run(steps, {"ev": events.where(F.col("ts").isNotNull())}, "out")
    untimed = events.where(F.col("ts").isNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return sessions.unionByName(untimed.select("user_id", F.lit(None).cast("timestamp_ntz").alias("start"), "n"))


USER_SESSIONS_SQL = """
WITH o AS (SELECT user_id, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
           FROM events WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(ts) AS start, count(*) AS n FROM s GROUP BY user_id, sid
UNION ALL SELECT user_id, NULL, count(*) FROM events WHERE ts IS NULL GROUP BY user_id
"""


def customer_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two overlapping customer subsets, columns in different orders, stacked by name."""
    c = _t(spark, base_dir, "customer")
    a = c.where(F.col("c_acctbal") > 5000).select("c_custkey", "c_name", "c_acctbal")
    b = c.where(F.col("c_nationkey") < 10).select("c_acctbal", "c_custkey", "c_name")
    return _run([{"operation": "Merge", "left": "a", "right": "b", "output": "both"}], {"a": a, "b": b}, "both")


CUSTOMER_UNION_SQL = """
SELECT c_custkey, c_name, c_acctbal FROM customer WHERE c_acctbal > 5000
UNION ALL SELECT c_custkey, c_name, c_acctbal FROM customer WHERE c_nationkey < 10
"""

TOGGLED_STEPS = [
    {"operation": "Select", "input": "orders", "columns": ["o_orderkey"], "output": "a", "enabled": False},
    {"operation": "Filter", "input": "a", "condition": "o_totalprice > 1e9", "output": "b", "enabled": False},
    {"operation": "Map", "input": "b", "new_column": "z", "expression": "no_such_function(1)", "output": "c", "enabled": False},
    {"operation": "Reduce", "input": "c", "group_by": ["o_custkey"], "aggregation": {"n": "count(*)"}, "output": "d", "enabled": False},
]


def disabled_order_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four disabled steps (one with an invalid expression) return the orders unchanged."""
    return _run(TOGGLED_STEPS, {"orders": _t(spark, base_dir, "orders")}, "d")


DISABLED_ORDER_STEPS_SQL = "SELECT * FROM orders"


def order_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """One filtered orders table feeding a detail sink and a per-priority summary sink."""
    out = scratch_dir(spark, "order-fanout")
    pipeline = {
        "sources": [{"name": "orders", "format": "parquet", "path": _path(base_dir, "orders"), "options": {}}],
        "transformations": [
            {"operation": "Filter", "input": "orders", "condition": "o_orderstatus = 'O'", "output": "open"},
            {"operation": "Reduce", "input": "open", "group_by": ["o_orderpriority"], "aggregation": {"n": "count(*)", "total": "CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE)"}, "output": "by_priority"},
        ],
        "sinks": [
            {"input": "open", "format": "parquet", "path": f"{out}/open", "options": {}},
            {"input": "by_priority", "format": "csv", "path": f"{out}/by_priority", "options": CSV_WRITE_OPTIONS},
        ],
    }
    run_pipeline(spark, pipeline)
    detail = spark.read.parquet(f"{out}/open")
    summary = read_source(spark, "csv", f"{out}/by_priority", CSV_READ_OPTIONS, schema="o_orderpriority string, n bigint, total double")
    check = detail.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("n_detail"))
    return summary.join(check, summary["o_orderpriority"].eqNullSafe(check["o_orderpriority"])).drop(
        check["o_orderpriority"]
    )


ORDER_FANOUT_SQL = """
SELECT o_orderpriority, count(*) AS n, CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS total, count(*) AS n_detail
FROM orders WHERE o_orderstatus = 'O' GROUP BY 1
"""

ORDER_TEMPLATE = {
    "sources": [{"name": "orders_in"}],
    "sinks": [{"name": "orders_out"}],
    "transformations": [
        {"operation": "Filter", "input": "orders_in", "condition": "o_totalprice > 100000", "output": "large"},
        {"operation": "Map", "input": "large", "new_column": "year", "expression": "year(o_orderdate)", "output": "orders_out"},
    ],
}


def order_template_two_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One template bound to two order subsets (as files), results merged."""
    orders = _t(spark, base_dir, "orders")
    folder = scratch_dir(spark, "order-template")
    write_table(orders.where(F.col("o_orderstatus") == "F"), "parquet", f"{folder}/finished.parquet")
    write_table(orders.where(~F.col("o_orderstatus").eqNullSafe("F")), "parquet", f"{folder}/other.parquet")
    for name in ("finished", "other"):
        pipeline = bind_template(
            ORDER_TEMPLATE,
            [{"path": f"{folder}/{name}.parquet", "dataset": "orders_in"}],
            [{"path": f"{folder}/{name}_out.parquet", "dataset": "orders_out"}],
        )
        run_pipeline(spark, pipeline)
    a = spark.read.parquet(f"{folder}/finished_out.parquet")
    b = spark.read.parquet(f"{folder}/other_out.parquet")
    return _run([{"operation": "Merge", "left": "a", "right": "b", "output": "m"}], {"a": a, "b": b}, "m")


ORDER_TEMPLATE_TWO_INPUTS_SQL = "SELECT *, CAST(year(o_orderdate) AS INTEGER) AS year FROM orders WHERE o_totalprice > 100000"
