"""Find credentials in texts and tell live-looking ones from copied examples.

Patterns find candidate spans.  The hash of each candidate's value is then
counted over the whole corpus by distinct repository and owner: a value that
many owners hold was copied from documentation or a tutorial, one that stays
with its owner looks live.  Only hashes leave the text, and each task sends a
value once for each owner, so a value that fills the corpus stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.llm.storage import read, saved

# (kind, pattern, group that holds the value, least code points of that group).  A match
# whose value is too short is dropped after matching, as later matches start behind it.
BASE_KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
MORE_KINDS = [
    ("bearer", r"(?i:bearer)\x20+([A-Za-z0-9._~+/=-]{20,})", 1, 20),
    ("url", r"://[^\s/:@]{1,64}:([^\s/:@]{6,256})@", 1, 6),
    ("key_block", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----([A-Za-z0-9+/=\s]*)", 1, 0),
]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source",
                 owner_col: str = "source", widely: int = 3) -> DataFrame:
    """One row per input row with its candidate spans.

    Columns: ``id_col``, spans: array of (start, rank, end, kind, value_sha256,
    repos, owners, example) by start, then rank (the kind's place in the lists
    above); starts and ends count code points, ends are exclusive.  example: at
    least ``widely`` owners hold the value.  Null texts count as empty, null
    repositories or owners as one of their own.  Documents without candidates
    have an empty array.  Repeated rows each get their spans.
    """
    kinds = [*BASE_KINDS, *MORE_KINDS]
    text = F.coalesce(F.col(text_col), F.lit(""))
    hits = docs.select(
        F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"), text.alias("_text"),
        F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("_repo"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("_owner"),
        *(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern, _, _ in kinds))

    def of_kind(rank):
        kind, pattern, group, least = kinds[rank]
        value = lambda hit: F.regexp_extract(hit, pattern, group)
        found = F.transform(kind, lambda hit: F.struct(
            F.length(hit).alias("chars"), (F.length(value(hit)) >= least).alias("good"), F.sha2(value(hit), 256).alias("value")))
        # What lies between the matches tells where they start.
        gaps = F.transform(F.split("_text", pattern), lambda gap: F.length(gap))
        return F.when(F.size(kind) > 0, F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                                 gaps.alias("gaps"), found.alias("found")))

    rows = saved(hits.select("_id", "_row", "_repo", "_owner", F.array_compact(F.array(*map(of_kind, range(len(kinds))))).alias("kinds")),
                 "secret-candidates")
    each = (rows.select("_row", "_repo", "_owner", F.explode("kinds").alias("k"))
            .select("_row", "_repo", "_owner", "k.rank", "k.kind", F.posexplode(F.arrays_zip("k.gaps", "k.found")).alias("n", "x"))
            .select("_row", "_repo", "_owner", "rank", "kind", "n", F.col("x.gaps").alias("gap"), F.col("x.found").alias("hit")))
    before = Window.partitionBy("_row", "rank").orderBy("n")
    spans = (each.withColumn("end", F.sum(F.col("gap") + F.coalesce("hit.chars", F.lit(0))).over(before))
             .where(F.col("hit.good"))
             .select("_row", "_repo", "_owner", "rank", "kind", (F.col("end") - F.col("hit.chars")).alias("start"), "end",
                     F.col("hit.value").alias("value_sha256")))
    held = (spans.select("value_sha256", "_repo", "_owner").distinct().groupBy("value_sha256")
            .agg(F.count_distinct("_repo").alias("repos"), F.count_distinct("_owner").alias("owners")))
    span = F.struct("start", "rank", "end", "kind", "value_sha256", "repos", "owners", (F.col("owners") >= widely).alias("example"))
    by_row = spans.join(held, "value_sha256").groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    joined = rows.select("_id", "_row").join(by_row, "_row", "left")
    return joined.select(F.col("_id").alias(id_col), F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType)).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts and digest of the base kinds' spans, then all spans,
    and those whose value looks live, each as kind:start:end joined by commas."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    base = lambda s: s["rank"] < len(BASE_KINDS)
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, *_ in BASE_KINDS),
        F.sha2(said(F.filter("spans", base)), 256).alias("base_sha256"), said(F.col("spans")).alias("spans"),
        said(F.filter("spans", lambda s: ~s["example"])).alias("live_spans"))
