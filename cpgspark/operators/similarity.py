"""Copied and near-copied source files, and vocabulary size estimates.

Exact copies group on the content hash.  Near copies use MinHash with
banding (locality-sensitive hashing) written in Spark SQL: each file's
distinct trimmed lines are hashed, ``bands * rows`` minimum hashes form its
signature, and files sharing all ``rows`` minima of some band become
candidates.  Identical line sets collapse to one representative first, so a
large group of copies never forms a bucket of all-pairs candidates; their
pairs are emitted once, at similarity 1.0, because every one of them belongs
in the result.  Candidate similarity is then computed exactly from the two
line-hash sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpgspark.functions.text import LINE_BREAK_CLASS, content_hash
from cpgspark.operators.components import smallest_connected
from cpgspark.session import checkpoint_root, written

# Characters Python's str.strip() removes that Java's \s (Unicode mode) keeps.
_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def identical_files(decoded: DataFrame) -> DataFrame:
    """Groups of two or more paths whose decoded text hashes alike."""
    return (decoded.where(F.col("text").isNotNull())
            .select("file_path", content_hash(F.col("text")).alias("file_hash"))
            .groupBy("file_hash")
            .agg(F.array_sort(F.collect_set("file_path")).alias("paths"))
            .withColumn("copies", F.size("paths").cast("bigint"))
            .where(F.col("copies") >= 2))


def file_copy_groups(decoded: DataFrame) -> DataFrame:
    """Every decodable file with its content's hash, smallest path and number of paths.

    One row per file, so a text that is copied everywhere, such as the empty file,
    never gathers in one row.
    """
    files = (decoded.where(F.col("text").isNotNull())
             .select("file_path", content_hash(F.col("text")).alias("file_hash")).distinct())
    groups = files.groupBy("file_hash").agg(F.min("file_path").alias("first_path"), F.count("*").alias("copies"))
    return files.join(groups, "file_hash").select("file_path", "file_hash", "first_path", "copies")


def line_sets(decoded: DataFrame) -> DataFrame:
    """Per file: sorted distinct 64-bit hashes of its trimmed, non-blank lines."""
    lines = (decoded.where(F.col("text").isNotNull())
             .select("file_path", F.explode(F.split("text", LINE_BREAK_CLASS)).alias("line"))
             .select("file_path", F.regexp_replace("line", _STRIP, "").alias("line"))
             .where(F.col("line") != ""))
    return (lines.select("file_path", F.xxhash64("line").alias("h")).distinct()
            .groupBy("file_path").agg(F.array_sort(F.collect_list("h")).alias("hashes")))


def band_keys(sets: DataFrame, key: str, bands: int, rows: int) -> DataFrame:
    """``key``, band and bucket for each band of a set's ``bands * rows`` least hashes."""
    # One minimum per hash seed, taken inside each file's own hashes; a band is a run of them.
    minima = F.transform(F.sequence(F.lit(0), F.lit(bands * rows - 1)),
                         lambda i: F.array_min(F.transform("hashes", lambda h: F.xxhash64(i, h))))
    buckets = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                          lambda band: F.xxhash64(F.slice("minima", band * rows + 1, rows)))
    return (sets.select(key, minima.alias("minima"))
            .select(key, F.posexplode(buckets).alias("band", "bucket")))


def jaccard(a: str, b: str) -> Column:
    """Share of common members of two arrays without repeats."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def near_duplicate_files(decoded: DataFrame, threshold: float = 0.8, bands: int = 20,
                         rows: int = 5) -> DataFrame:
    """Pairs ``path_a < path_b`` whose line-set Jaccard similarity is at
    least ``threshold`` (exact on line hashes), found through MinHash LSH.

    With 20 bands of 5 rows a pair at similarity 0.9 is a candidate with
    probability above 0.9999, and one at 0.8 above 0.999.
    """
    checkpoint_root(decoded.sparkSession)
    sets = line_sets(decoded).withColumn("set_id", F.xxhash64("hashes")).checkpoint()
    groups = (sets.groupBy("set_id")
              .agg(F.min("file_path").alias("rep"), F.first("hashes").alias("hashes")))
    members = sets.select("set_id", "file_path")

    keys = band_keys(groups, "rep", bands, rows)
    a, b = keys.alias("a"), keys.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                         & (F.col("a.rep") < F.col("b.rep")))
                  .select(F.col("a.rep").alias("rep_a"), F.col("b.rep").alias("rep_b")).distinct())
    ga = groups.select(F.col("rep").alias("rep_a"), F.col("hashes").alias("ha"), F.col("set_id").alias("sa"))
    gb = groups.select(F.col("rep").alias("rep_b"), F.col("hashes").alias("hb"), F.col("set_id").alias("sb"))
    scored = (candidates.join(ga, "rep_a").join(gb, "rep_b")
              .select("sa", "sb", jaccard("ha", "hb").alias("similarity"))
              .where(F.col("similarity") >= threshold))
    ma = members.select(F.col("set_id").alias("sa"), F.col("file_path").alias("pa"))
    mb = members.select(F.col("set_id").alias("sb"), F.col("file_path").alias("pb"))
    across = scored.join(ma, "sa").join(mb, "sb").select("pa", "pb", "similarity")
    within = (ma.join(mb, F.col("sa") == F.col("sb")).where(F.col("pa") < F.col("pb"))
              .select("pa", "pb", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return pairs.select(F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"),
                        "similarity")


def likeness_links(sets: DataFrame, bands: int = 20, rows: int = 5, absorb: float = 0.8, link: float = 0.7) -> DataFrame:
    """Links (src, dst) that join all sets alike into connected groups.

    ``sets``: set_id and hashes.  In each bucket of a band every set is compared with
    one representative only.  Sets with at least the ``link`` similarity are linked to
    it; those with ``absorb`` or more then leave the bucket with it, and the others are
    compared with the next one.  Distances obey the triangle inequality, so a set that
    is within ``absorb - link`` of one that leaves is linked to the same representative:
    sets of similarity 0.9 that meet in a bucket always end in one group.  A group of
    copies costs as many comparisons as it has members.
    """
    waiting = written(band_keys(sets, "set_id", bands, rows))
    hashes = lambda side: sets.select(F.col("set_id").alias(side), F.col("hashes").alias(f"{side}_hashes"))
    found: DataFrame | None = None
    while True:
        first = waiting.groupBy("band", "bucket").agg(F.min("set_id").alias("dst"))
        waiting = written(waiting.join(first, ["band", "bucket"]).where(F.col("set_id") != F.col("dst")))
        if waiting.isEmpty():
            return found if found is not None else waiting.select(F.col("set_id").alias("src"), "dst")
        compared = written(
            waiting.select(F.col("set_id").alias("src"), "dst").distinct().join(hashes("src"), "src").join(hashes("dst"), "dst")
            .select("src", "dst", jaccard("src_hashes", "dst_hashes").alias("similarity")).where(F.col("similarity") >= link))
        links = compared.select("src", "dst")
        found = links if found is None else found.unionByName(links)
        absorbed = compared.where(F.col("similarity") >= absorb).select(F.col("src").alias("set_id"), "dst")
        waiting = written(waiting.join(absorbed, ["set_id", "dst"], "left_anti").select("set_id", "band", "bucket"))


def copy_clusters(decoded: DataFrame) -> DataFrame:
    """Every decodable file with its content's hash and number of copies, and the family of
    exact and near copies it belongs to, named after its smallest path.

    Near copies share at least about 0.8 of their trimmed lines; families are joined by
    chains of them.  Files without any text in their lines are alike only if they are equal.
    """
    text = F.col("text")
    files = written(decoded.where(text.isNotNull()).select("file_path", content_hash(text).alias("file_hash"), "text")
                    .dropDuplicates(["file_path"]))
    contents = files.groupBy("file_hash").agg(F.count(F.lit(1)).alias("copies"), F.min("file_path").alias("file_path"))
    lines = written(line_sets(files.join(contents.select("file_path"), "file_path", "left_semi"))
                    .withColumn("set_id", F.xxhash64("hashes")))
    roots = smallest_connected(likeness_links(lines.dropDuplicates(["set_id"]))).withColumnRenamed("id", "set_id")
    family = F.coalesce(F.coalesce("root", "set_id").cast("string"), "file_hash")
    contents = written(contents.join(lines.select("file_path", "set_id"), "file_path", "left").join(roots, "set_id", "left")
                       .select("file_hash", "copies", "file_path", family.alias("family")))
    families = contents.groupBy("family").agg(F.min("file_path").alias("cluster_id"), F.sum("copies").alias("cluster_files"))
    of_hash = contents.join(families, "family").select("file_hash", "copies", "cluster_id", "cluster_files")
    return files.select("file_path", "file_hash").join(of_hash, "file_hash").select(
        "file_path", "file_hash", "copies", "cluster_id", "cluster_files")


def approx_name_cardinality(nodes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per node type."""
    return (nodes.where(F.col("node_type").isNotNull() & F.col("name").isNotNull())
            .groupBy("node_type")
            .agg(F.approx_count_distinct("name", rsd).alias("distinct_names")))


# Expected-result SQL (DuckDB, tables as views under their own names) for
# identical_files and file_copy_groups at the base commit; tests compare the jobs with it.
_FILE_HASHES_SQL = """
WITH sel AS (
  SELECT DISTINCT file_path, content, string_split(file_path, '/') AS seg FROM source_files
  WHERE repo_commit = 'a41c9e2' AND suffix(file_path, '.py') AND NOT list_contains(seg, '.git')
    AND NOT (starts_with(seg[-1], 'test_') OR suffix(seg[-1], '_test.py')
             OR seg[-1] IN ('setup.py', 'conftest.py', '__init__.py')
             OR list_has_any(seg[1:len(seg) - 1], ['test', 'tests']))),
h AS (SELECT file_path, sha256(regexp_replace(TRY(decode(content)), '\\r\\n?', chr(10), 'g')) AS file_hash
      FROM sel WHERE TRY(decode(content)) IS NOT NULL)
"""
IDENTICAL_FILES_SQL = _FILE_HASHES_SQL + """
SELECT file_hash, list_sort(list(DISTINCT file_path)) AS paths, count(DISTINCT file_path) AS copies
FROM h GROUP BY file_hash HAVING count(DISTINCT file_path) >= 2
"""
FILE_COPY_GROUPS_SQL = _FILE_HASHES_SQL + """
SELECT file_path, file_hash, min(file_path) OVER same AS first_path, count(*) OVER same AS copies
FROM h WINDOW same AS (PARTITION BY file_hash)
"""
