"""Decoding, validation and routing of raw topic records.

Records keep the Kafka reader's layout ``(key, value, topic, partition,
offset, timestamp, timestampType)``.  Each value is parsed once into a
Variant; members are then read with JSON-type checks
(:mod:`cpgspark.functions.jsonfields`).  All checks are plain column
expressions, so a whole topic validates in one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpgspark.functions import jsonfields as J
from cpgspark.functions.eventtime import parse_event_time
from cpgspark.schemas import EDGES_TOPIC, ERRORS_TOPIC, METADATA_TOPIC, NODES_TOPIC

ENVELOPE = ("schema_version", "event_timestamp", "file_path", "repo_commit")
EDGE_TYPES = ("AST", "CFG", "DFG", "CALL")
POSITION = ["topic", "partition", "offset"]

# The versioned event contracts, one per topic: member -> (JSON type,
# null allowed, required).  Every kind also carries the envelope, whose four
# members are required strings.
_ENVELOPE_RULES = {name: ("string", False, True) for name in ENVELOPE}
EVENT_CONTRACTS = {
    NODES_TOPIC: {
        **_ENVELOPE_RULES,
        "node_id": ("string", False, True),
        "node_type": ("string", False, True),
        "name": ("string", True, False),
        "line_start": ("integer", False, True),
        "line_end": ("integer", False, True),
        "col_start": ("integer", True, False),
        "col_end": ("integer", True, False),
        "code_snippet": ("string", True, False),
        "repo": ("string", False, False),
    },
    EDGES_TOPIC: {
        **_ENVELOPE_RULES,
        "edge_id": ("string", False, True),
        "edge_type": ("string", False, True),
        "source_node_id": ("string", False, True),
        "target_node_id": ("string", False, True),
        "dfg_variable": ("string", True, False),
    },
    METADATA_TOPIC: {
        **_ENVELOPE_RULES,
        "file_hash": ("string", False, True),
        "language": ("string", False, True),
        "loc": ("integer", False, True),
        "num_nodes": ("integer", False, True),
        "num_edges": ("integer", False, True),
        "repo": ("string", False, False),
    },
    ERRORS_TOPIC: {
        **_ENVELOPE_RULES,
        "error_type": ("string", False, True),
        "error_message": ("string", False, True),
        "stack_trace": ("string", True, False),
    },
}
ID_PATTERN = r"^[0-9a-f]{16,64}\z"
HASH_PATTERN = r"^[0-9a-f]{64}\z"
PATTERN_MEMBERS = {"node_id": ID_PATTERN, "edge_id": ID_PATTERN, "source_node_id": ID_PATTERN,
                   "target_node_id": ID_PATTERN, "file_hash": HASH_PATTERN}
MINIMUM_ZERO = ("line_start", "line_end", "col_start", "col_end", "loc", "num_nodes", "num_edges")
# RFC 3339 date-time: 'T' (either case), any fraction, 'Z' or a numeric offset.
RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt](\d{2}):(\d{2}):(\d{2})(\.\d+)?([Zz]|[+-](\d{2}):(\d{2}))\z"


def with_members(records: DataFrame, names) -> DataFrame:
    """Records with ``obj`` and, for each name, the member and its JSON type,
    each computed once per record (see :mod:`cpgspark.functions.jsonfields`)."""
    return J.with_members(J.with_object(records), names)


def key_text(key: Column) -> Column:
    return key.cast("string")


# ------------------------------------------------------------------ decoding
def decode_events(records: DataFrame) -> DataFrame:
    """Typed envelope of every record, with its key, position and members."""
    v = with_members(records, ENVELOPE)
    obj = F.col("obj")
    return v.select(
        *POSITION, key_text(F.col("key")).alias("key"),
        obj.isNotNull().alias("is_object"),
        F.when(obj.isNotNull(), J.member_names(F.col("value"))).alias("members"),
        *[J.string_member(m).alias(m) for m in ENVELOPE])


def event_times(records: DataFrame) -> DataFrame:
    """Every record's event timestamp text and its parsed UTC instant."""
    v = with_members(records, ["event_timestamp"])
    ts = J.string_member("event_timestamp")
    return v.select(*POSITION, ts.alias("event_timestamp"),
                    parse_event_time(ts).alias("event_time"))


# ---------------------------------------------------------------- validation
METADATA_COLUMNS = ("file_path", "file_hash", "language", "loc", "num_nodes", "num_edges",
                    "repo", "repo_commit", "schema_version", "event_timestamp")
_INT_MEMBERS = {"loc", "num_nodes", "num_edges", "line_start", "line_end", "col_start", "col_end"}


def metadata_checks() -> Column:
    """The metadata consumer's thirteen checks (needs the metadata members)."""
    path = J.string_member("file_path")
    hash_ = J.string_member("file_hash")
    ok = [
        J.string_member("schema_version") == "v1",
        path.isNotNull(),
        path == key_text(F.col("key")),
        J.string_member("event_timestamp").isNotNull(),
        J.string_member("repo_commit").isNotNull(),
        hash_.isNotNull(),
        hash_.rlike(HASH_PATTERN),
        J.string_member("language") == "python",
    ]
    for m in ("loc", "num_nodes", "num_edges"):
        ok.append(J.int_member(m) >= 0)
    cond = F.col("obj").isNotNull()
    for c in ok:
        cond = cond & F.coalesce(c, F.lit(False))
    return F.coalesce(cond, F.lit(False))


def typed_member(name: str) -> Column:
    """The member read as its store column type; a wrong JSON type is null."""
    return J.int_member(name) if name in _INT_MEMBERS else J.string_member(name)


def valid_metadata(metadata_records: DataFrame) -> DataFrame:
    """Metadata events that pass every check; the rest are dropped."""
    v = with_members(metadata_records, METADATA_COLUMNS)
    return v.where(metadata_checks()).select(
        "partition", "offset", *[typed_member(m).alias(m) for m in METADATA_COLUMNS])


def _rfc3339(ts: Column) -> Column:
    date_ok = F.try_to_date(F.substring(ts, 1, 10), "yyyy-MM-dd").isNotNull()
    hh = F.regexp_extract(ts, RFC3339, 1).cast("int")
    mm = F.regexp_extract(ts, RFC3339, 2).cast("int")
    ss = F.regexp_extract(ts, RFC3339, 3).cast("int")
    oh = F.regexp_extract(ts, RFC3339, 6)
    om = F.regexp_extract(ts, RFC3339, 7)
    offset_ok = (oh == "") | ((oh.cast("int") <= 23) & (om.cast("int") <= 59))
    return F.coalesce(ts.rlike(RFC3339) & date_ok & (hh <= 23) & (mm <= 59) & (ss <= 60)
                      & offset_ok, F.lit(False))


def _violations(topic: str) -> Column:
    """Sorted, distinct rule names a record of ``topic`` breaks (needs the
    members of the topic's contract)."""
    rules = EVENT_CONTRACTS[topic]
    checks = []
    for name, (jtype, nullable, required) in rules.items():
        t = J.json_type(name)
        present = J.present(name)
        if required:
            checks.append(F.when(~present, F.lit(f"required:{name}")))
        good = J.is_string(name) if jtype == "string" else J.is_integer(name)
        if nullable:
            good = good | F.coalesce(t == "VOID", F.lit(False))
        checks.append(F.when(present & ~good, F.lit(f"type:{name}")))
        if name in PATTERN_MEMBERS:
            s = J.string_member(name)
            checks.append(F.when(s.isNotNull() & ~s.rlike(PATTERN_MEMBERS[name]),
                                 F.lit(f"pattern:{name}")))
        if name in MINIMUM_ZERO:
            checks.append(F.when(J.is_integer(name) & (J.number_member(name) < 0), F.lit(f"minimum:{name}")))
    sv = J.string_member("schema_version")
    checks.append(F.when(J.present("schema_version") & ~F.coalesce(sv == "v1", F.lit(False)),
                         F.lit("const:schema_version")))
    ts = J.string_member("event_timestamp")
    checks.append(F.when(ts.isNotNull() & ~_rfc3339(ts), F.lit("format:event_timestamp")))
    if topic == EDGES_TOPIC:
        es = J.string_member("edge_type")
        checks.append(F.when(J.present("edge_type") & ~F.coalesce(es.isin(*EDGE_TYPES), F.lit(False)),
                             F.lit("enum:edge_type")))
    allowed = F.array(*[F.lit(n) for n in rules])
    extras = F.transform(F.array_except(J.member_names(F.col("value")), allowed),
                         lambda m: F.concat(F.lit("extra:"), m))
    found = F.concat(F.array_compact(F.array(*checks)), extras)
    return F.when(F.col("obj").isNull(), F.array(F.lit("json"))).otherwise(
        F.array_sort(F.array_distinct(found)))


def check_contract(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic that break its contract, with every violation.

    Each member is extracted once per record; the rules are plain column
    expressions over those columns.  The list is itself generator output, so
    the size filter stays above it rather than being pushed down with every
    rule inlined.
    """
    v = with_members(records, EVENT_CONTRACTS[topic])
    checked = J.computed_once(v, violations=_violations(topic)).select(*POSITION, "violations")
    return checked.where(F.size("violations") > 0)


# -------------------------------------------------------------- dead letters
NODE_KEY = ("node_id",)
EDGE_KEY = ("edge_id", "edge_type", "source_node_id", "target_node_id")


def rejection_reason() -> Column:
    """Why a sink cannot apply a record, or null when it can (needs the
    identity and metadata members)."""
    topic = F.col("topic")
    node_ok = J.is_string("node_id")
    edge_ok = J.is_string(EDGE_KEY[0])
    for m in EDGE_KEY[1:]:
        edge_ok = edge_ok & J.is_string(m)
    return (F.when(F.col("obj").isNull(), F.lit("not_json"))
            .when((topic == NODES_TOPIC) & ~node_ok, F.lit("missing_id"))
            .when((topic == EDGES_TOPIC) & ~edge_ok, F.lit("missing_id"))
            .when((topic == METADATA_TOPIC) & ~metadata_checks(), F.lit("invalid_metadata")))


def with_rejection(records: DataFrame) -> DataFrame:
    """Records with members for routing and a ``reason`` column (null when a
    sink applies the record)."""
    v = with_members(records, NODE_KEY + EDGE_KEY + METADATA_COLUMNS)
    return J.computed_once(v, reason=rejection_reason())


def dead_letters(records: DataFrame) -> DataFrame:
    """Records the graph and metadata sinks reject, raw, with a reason."""
    return (with_rejection(records).where(F.col("reason").isNotNull())
            .select(*POSITION, "key", "value", "reason"))


# ---------------------------------------------------------- stream health
def late_events(records: DataFrame, max_lag_seconds: int = 86400) -> DataFrame:
    """Records whose broker time is more than ``max_lag_seconds`` after their
    own event time; unparseable times are not reported."""
    v = with_members(records, ["event_timestamp", "file_path"])
    timed = J.computed_once(v, event_time=parse_event_time(J.string_member("event_timestamp")))
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000.0)
    return (timed.where(F.col("event_time").isNotNull())
            .select(*POSITION, J.string_member("file_path").alias("file_path"), "event_time",
                    F.col("timestamp").alias("broker_time"), lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > max_lag_seconds))


def topic_partition_stats(records: DataFrame) -> DataFrame:
    """Records, keys, offsets and broker times per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def duplicate_events(records: DataFrame) -> DataFrame:
    """Byte-identical (topic, key, value) groups: producer retries.

    Values are told apart by their SHA-256, so whole messages are never shuffled,
    and copies collapse in the map-side partial aggregate.
    """
    first = F.min(F.struct("partition", "offset"))
    return (records.groupBy("topic", "key", F.sha2("value", 256).alias("value_sha256"))
            .agg(F.count("*").alias("copies"), first.alias("first"))
            .where(F.col("copies") >= 2)
            .select("topic", key_text(F.col("key")).alias("key"), "copies",
                    F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset")))


def error_summary(error_records: DataFrame) -> DataFrame:
    """Error events, files and commits per error type, most frequent first."""
    v = with_members(error_records, ["error_type", "file_path", "repo_commit"])
    return (v.select(J.string_member("error_type").alias("error_type"),
                     J.string_member("file_path").alias("file_path"),
                     J.string_member("repo_commit").alias("repo_commit"))
            .where(F.col("error_type").isNotNull())
            .groupBy("error_type")
            .agg(F.count("*").alias("events"), F.count_distinct("file_path").alias("files"),
                 F.count_distinct("repo_commit").alias("commits"))
            .orderBy(F.desc("events"), "error_type"))


def hot_file_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of a topic's records.

    Exact counts from one map-side-combined aggregate; the total is a scalar
    subquery, so no join or single-partition window is needed.
    """
    total = records.select(F.count("*")).scalar()
    return (records.where(F.col("key").isNotNull()).groupBy("key")
            .agg(F.count("*").alias("records"))
            .where(F.col("records") >= total * F.lit(min_share))
            .select(key_text(F.col("key")).alias("key"), "records"))


# Expected-result SQL (DuckDB, tables as views under their own names); tests
# compare the record-level jobs above with it.
TOPIC_PARTITION_STATS_SQL = """
WITH t AS (
  SELECT * FROM node_topic UNION ALL SELECT * FROM edge_topic
  UNION ALL SELECT * FROM metadata_topic UNION ALL SELECT * FROM error_topic)
SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM t GROUP BY topic, "partition"
"""
DUPLICATE_EVENTS_SQL = """
WITH t AS (
  SELECT * FROM node_topic UNION ALL SELECT * FROM edge_topic
  UNION ALL SELECT * FROM metadata_topic UNION ALL SELECT * FROM error_topic)
SELECT topic, decode(any_value(key)) AS key, count(*) AS copies,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset
FROM t GROUP BY topic, key, value HAVING count(*) >= 2
"""
VALID_METADATA_SQL = """
WITH t AS (
  SELECT "partition", "offset", TRY(decode(key)) AS k, TRY(decode(value)) AS v FROM metadata_topic),
g AS (SELECT "partition", "offset", k, CASE WHEN coalesce(json_valid(v), false) THEN v END AS v FROM t),
j AS (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS ok FROM g)
SELECT "partition", "offset",
  v->>'$.file_path' AS file_path, v->>'$.file_hash' AS file_hash, v->>'$.language' AS language,
  CAST(v->>'$.loc' AS INTEGER) AS loc, CAST(v->>'$.num_nodes' AS INTEGER) AS num_nodes,
  CAST(v->>'$.num_edges' AS INTEGER) AS num_edges,
  CASE WHEN json_type(v, '$.repo') = 'VARCHAR' THEN v->>'$.repo' END AS repo,
  v->>'$.repo_commit' AS repo_commit, v->>'$.schema_version' AS schema_version,
  v->>'$.event_timestamp' AS event_timestamp
FROM j
WHERE ok
  AND json_type(v, '$.schema_version') = 'VARCHAR' AND v->>'$.schema_version' = 'v1'
  AND json_type(v, '$.file_path') = 'VARCHAR' AND v->>'$.file_path' = k
  AND json_type(v, '$.event_timestamp') = 'VARCHAR' AND json_type(v, '$.repo_commit') = 'VARCHAR'
  AND json_type(v, '$.file_hash') = 'VARCHAR' AND regexp_full_match(v->>'$.file_hash', '[0-9a-f]{64}')
  AND json_type(v, '$.language') = 'VARCHAR' AND v->>'$.language' = 'python'
  AND json_type(v, '$.loc') IN ('UBIGINT', 'BIGINT') AND CAST(v->>'$.loc' AS BIGINT) >= 0
  AND json_type(v, '$.num_nodes') IN ('UBIGINT', 'BIGINT') AND CAST(v->>'$.num_nodes' AS BIGINT) >= 0
  AND json_type(v, '$.num_edges') IN ('UBIGINT', 'BIGINT') AND CAST(v->>'$.num_edges' AS BIGINT) >= 0
"""
ERROR_SUMMARY_SQL = """
WITH t AS (SELECT TRY(decode(value)) AS v FROM error_topic),
g AS (SELECT CASE WHEN coalesce(json_valid(v), false) THEN v END AS v FROM t),
j AS (SELECT v FROM g
      WHERE coalesce(json_type(v) = 'OBJECT', false) AND json_type(v, '$.error_type') = 'VARCHAR')
SELECT v->>'$.error_type' AS error_type, count(*) AS events,
       count(DISTINCT CASE WHEN json_type(v, '$.file_path') = 'VARCHAR' THEN v->>'$.file_path' END) AS files,
       count(DISTINCT CASE WHEN json_type(v, '$.repo_commit') = 'VARCHAR' THEN v->>'$.repo_commit' END)
         AS commits
FROM j GROUP BY 1 ORDER BY events DESC, error_type
"""
DECODE_EVENTS_SQL = """
WITH t AS (
  SELECT topic, "partition", "offset", key, value FROM node_topic UNION ALL
  SELECT topic, "partition", "offset", key, value FROM edge_topic UNION ALL
  SELECT topic, "partition", "offset", key, value FROM metadata_topic UNION ALL
  SELECT topic, "partition", "offset", key, value FROM error_topic),
d AS (SELECT topic, "partition", "offset", TRY(decode(key)) AS k, TRY(decode(value)) AS v FROM t),
g AS (SELECT topic, "partition", "offset", k, CASE WHEN coalesce(json_valid(v), false) THEN v END AS v FROM d),
j AS (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS is_object FROM g)
SELECT topic, "partition", "offset", k AS key, is_object,
  CASE WHEN is_object THEN list_sort(list_distinct(json_keys(v))) END AS members,
  CASE WHEN json_type(v, '$.schema_version') = 'VARCHAR' THEN v->>'$.schema_version' END AS schema_version,
  CASE WHEN json_type(v, '$.event_timestamp') = 'VARCHAR' THEN v->>'$.event_timestamp' END AS event_timestamp,
  CASE WHEN json_type(v, '$.file_path') = 'VARCHAR' THEN v->>'$.file_path' END AS file_path,
  CASE WHEN json_type(v, '$.repo_commit') = 'VARCHAR' THEN v->>'$.repo_commit' END AS repo_commit
FROM j
"""
DEAD_LETTERS_SQL = f"""
WITH valid AS ({VALID_METADATA_SQL}),
t AS (
  SELECT topic, "partition", "offset", key, value FROM node_topic UNION ALL
  SELECT topic, "partition", "offset", key, value FROM edge_topic UNION ALL
  SELECT topic, "partition", "offset", key, value FROM metadata_topic),
d AS (SELECT *, TRY(decode(value)) AS v FROM t),
g AS (SELECT topic, "partition", "offset", key, value,
             CASE WHEN coalesce(json_valid(v), false) THEN v END AS v FROM d),
j AS (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS is_object FROM g),
r AS (
  SELECT topic, "partition", "offset", key, value,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN topic = 'code.events.nodes' AND json_type(v, '$.node_id') IS DISTINCT FROM 'VARCHAR'
           THEN 'missing_id'
         WHEN topic = 'code.events.edges' AND (
              json_type(v, '$.edge_id') IS DISTINCT FROM 'VARCHAR'
              OR json_type(v, '$.edge_type') IS DISTINCT FROM 'VARCHAR'
              OR json_type(v, '$.source_node_id') IS DISTINCT FROM 'VARCHAR'
              OR json_type(v, '$.target_node_id') IS DISTINCT FROM 'VARCHAR') THEN 'missing_id'
         WHEN topic = 'code.events.metadata' AND NOT EXISTS (
              SELECT 1 FROM valid WHERE valid."partition" = j."partition" AND valid."offset" = j."offset")
           THEN 'invalid_metadata'
    END AS reason
  FROM j)
SELECT * FROM r WHERE reason IS NOT NULL
"""
_EVENT_TIME_ROWS_SQL = r"""
WITH t AS (
  SELECT topic, "partition", "offset", "timestamp", value FROM node_topic UNION ALL
  SELECT topic, "partition", "offset", "timestamp", value FROM edge_topic UNION ALL
  SELECT topic, "partition", "offset", "timestamp", value FROM metadata_topic UNION ALL
  SELECT topic, "partition", "offset", "timestamp", value FROM error_topic),
d AS (SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v FROM t),
g AS (SELECT topic, "partition", "offset", "timestamp",
             CASE WHEN coalesce(json_valid(v), false) THEN v END AS v FROM d),
e AS (SELECT topic, "partition", "offset", "timestamp",
             CASE WHEN coalesce(json_type(v) = 'OBJECT', false) AND json_type(v, '$.event_timestamp') = 'VARCHAR'
                  THEN v->>'$.event_timestamp' END AS event_timestamp,
             CASE WHEN coalesce(json_type(v) = 'OBJECT', false) AND json_type(v, '$.file_path') = 'VARCHAR'
                  THEN v->>'$.file_path' END AS file_path FROM g),
p AS (SELECT *,
  CASE WHEN regexp_full_match(event_timestamp,
         '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3}|\.\d{6})?(Z|[+-]\d{2}:\d{2})')
       THEN try_strptime(regexp_replace(event_timestamp, 'Z$', '+00:00'),
                         ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) END AS event_time
  FROM e)
"""
PARSE_EVENT_TIME_SQL = _EVENT_TIME_ROWS_SQL + """
SELECT topic, "partition", "offset", event_timestamp, event_time FROM p
"""
LATE_EVENTS_SQL = _EVENT_TIME_ROWS_SQL + """
SELECT topic, "partition", "offset", file_path, event_time, "timestamp" AS broker_time,
       (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM p
WHERE event_time IS NOT NULL AND (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 > 86400
"""
HOT_FILE_KEYS_SQL = """
SELECT decode(key) AS key, count(*) AS records FROM edge_topic WHERE key IS NOT NULL GROUP BY key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM edge_topic)
"""
_RFC3339_DUCKDB = (
    r"regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})')"
    r" AND try_strptime(substr(ts, 1, 10), '%Y-%m-%d') IS NOT NULL"
    r" AND TRY_CAST(substr(ts, 12, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(ts, 15, 2) AS INTEGER) <= 59"
    r" AND TRY_CAST(substr(ts, 18, 2) AS INTEGER) <= 60"
    r" AND (regexp_extract(ts, '([+-])(\d{2}):(\d{2})$', 2) = ''"
    r"      OR (TRY_CAST(regexp_extract(ts, '([+-])(\d{2}):(\d{2})$', 2) AS INTEGER) <= 23"
    r"          AND TRY_CAST(regexp_extract(ts, '([+-])(\d{2}):(\d{2})$', 3) AS INTEGER) <= 59))")
_TOPIC_TABLES = {NODES_TOPIC: "node_topic", EDGES_TOPIC: "edge_topic",
                 METADATA_TOPIC: "metadata_topic", ERRORS_TOPIC: "error_topic"}


def _contract_sql(topic: str) -> str:
    """Expected-result SQL (DuckDB) of one topic's contract violations, built
    from the same rule table the job uses, with DuckDB's own JSON types."""
    rules = EVENT_CONTRACTS[topic]
    checks = []
    for m, (jtype, nullable, required) in rules.items():
        jt = f"json_type(v, '$.{m}')"
        if required:
            checks.append(f"CASE WHEN {jt} IS NULL THEN 'required:{m}' END")
        good = f"{jt} = 'VARCHAR'" if jtype == "string" else f"{jt} IN ('UBIGINT', 'BIGINT')"
        if nullable:
            good = f"({good} OR {jt} = 'NULL')"
        checks.append(f"CASE WHEN {jt} IS NOT NULL AND NOT {good} THEN 'type:{m}' END")
        if m in PATTERN_MEMBERS:
            pat = "[0-9a-f]{64}" if m == "file_hash" else "[0-9a-f]{16,64}"
            checks.append(f"CASE WHEN {jt} = 'VARCHAR' AND NOT regexp_full_match(v->>'$.{m}', '{pat}')"
                          f" THEN 'pattern:{m}' END")
        if m in MINIMUM_ZERO:
            checks.append(f"CASE WHEN {jt} IN ('UBIGINT', 'BIGINT')"
                          f" AND TRY_CAST(v->>'$.{m}' AS DOUBLE) < 0 THEN 'minimum:{m}' END")
    checks.append("CASE WHEN json_type(v, '$.schema_version') IS NOT NULL AND"
                  " (json_type(v, '$.schema_version') <> 'VARCHAR' OR v->>'$.schema_version' <> 'v1')"
                  " THEN 'const:schema_version' END")
    checks.append(f"CASE WHEN ts IS NOT NULL AND NOT coalesce({_RFC3339_DUCKDB}, false)"
                  " THEN 'format:event_timestamp' END")
    if topic == EDGES_TOPIC:
        types = ", ".join(f"'{t}'" for t in EDGE_TYPES)
        checks.append("CASE WHEN json_type(v, '$.edge_type') IS NOT NULL AND"
                      f" (json_type(v, '$.edge_type') <> 'VARCHAR' OR v->>'$.edge_type' NOT IN ({types}))"
                      " THEN 'enum:edge_type' END")
    allowed = ", ".join(f"'{m}'" for m in rules)
    return f"""
SELECT topic, "partition", "offset", CASE WHEN v IS NULL THEN ['json'] ELSE list_sort(list_distinct(
  list_filter([{", ".join(checks)}], lambda x: x IS NOT NULL)
  || list_transform(list_filter(json_keys(v), lambda k: NOT list_contains([{allowed}], k)),
                    lambda k: 'extra:' || k))) END AS violations
FROM (SELECT topic, "partition", "offset", v,
             CASE WHEN json_type(v, '$.event_timestamp') = 'VARCHAR' THEN v->>'$.event_timestamp' END AS ts
      FROM (SELECT topic, "partition", "offset",
                   CASE WHEN coalesce(json_valid(TRY(decode(value))), false)
                         AND json_type(TRY(decode(value))) = 'OBJECT' THEN TRY(decode(value)) END AS v
            FROM {_TOPIC_TABLES[topic]}))"""


CHECK_CONTRACT_SQL = ("SELECT * FROM (" + "\nUNION ALL\n".join(_contract_sql(t) for t in EVENT_CONTRACTS)
                      + ") WHERE len(violations) > 0")
