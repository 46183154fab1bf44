"""Drop lines that many documents repeat, from levelled sorted runs of line hashes.

A run is a table of line keys with the number of documents that hold them, range-partitioned
and sorted by key.  Each batch of documents adds one small run at level 0; when a level has
``fan_out`` runs they are merged into one run of the next level, so the number of runs grows
with the logarithm of the batches.  Documents are cleaned by an anti-join of their lines with
the keys that reached the limit.  Runs can be kept, so that documents that arrive later are
cleaned against all earlier ones without reading those again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import run_folder

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """All lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """One 64-bit key per line, from the line without outer white space and with A-Z as a-z.

    Empty lines have a null key and are never dropped.
    """
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACE))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(F.split(folded, "\n", -1), key)


class LineRuns:
    """Levelled runs of line keys below ``folder``; those saved there earlier are taken up again."""

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 4):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out
        self.levels: list[list[str]] = []
        self.saved = 0
        try:
            states = spark.read.schema("saved int, level int, run string").option("recursiveFileLookup", "true").parquet(f"{folder}/saved")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        self.saved = states.agg(F.max("saved")).first()[0] or 0
        for _, level, run in states.filter(F.col("saved") == self.saved).orderBy("level", "run").collect():
            self._at(level).append(run)

    def _at(self, level: int) -> list[str]:
        while len(self.levels) <= level:
            self.levels.append([])
        return self.levels[level]

    def save(self) -> None:
        """Make the runs of now the ones that the folder holds; a stop before it leaves those of the last save."""
        self.saved += 1
        rows = [(self.saved, level, run) for level, runs in enumerate(self.levels) for run in runs]
        self.spark.createDataFrame(rows, "saved int, level int, run string").coalesce(1).write.parquet(f"{self.folder}/saved/{uuid.uuid4().hex}")

    def _write(self, counts: DataFrame, level: int) -> None:
        run = f"run-level-{level}-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("line_key").write.parquet(f"{self.folder}/{run}")
        self._at(level).append(run)
        if len(self.levels[level]) == self.fan_out:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._counts(merged), level + 1)

    def _counts(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/{run}" for run in runs]).groupBy("line_key").agg(F.sum("n_docs").alias("n_docs"))

    def add(self, keyed: DataFrame) -> None:
        """Add a batch of rows with a column ``line_keys``; every row counts as a document."""
        distinct = keyed.select(F.explode(F.array_distinct("line_keys")).alias("line_key"))
        self._write(distinct.filter("line_key is not null").groupBy("line_key")
                    .agg(F.count("*").alias("n_docs")), 0)

    def frequent(self, min_docs: int) -> DataFrame:
        """``line_key`` of all lines found in at least ``min_docs`` documents so far."""
        return self._counts([run for level in self.levels for run in level]).filter(
            F.col("n_docs") >= min_docs).select("line_key")


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, runs_folder: str | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    With ``runs_folder``, the documents of earlier calls with that folder count as well, and those
    of this call are added to them.

    Keeps all columns and rows and adds ``n_lines`` (before dropping) and ``n_dropped``; columns
    of these names are replaced.  A document whose lines all go has an empty text; a null text
    counts as one empty line and becomes empty.  Rows are told apart by id and text, so
    repeated rows count one by one and are cleaned alike.  The documents enter the runs in
    ``batches`` batches, as they would when they arrive over time.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-runs")
    row_key = F.xxhash64("doc_id", "text")
    docs.select(row_key.alias("row_key"), line_keys(F.col("text")).alias("line_keys")).write.parquet(f"{folder}/lines")
    keyed = spark.read.parquet(f"{folder}/lines")
    runs = LineRuns(spark, runs_folder or f"{folder}/runs")
    for batch in range(batches):
        runs.add(keyed.filter(F.pmod("row_key", F.lit(batches)) == batch))
    if runs_folder:
        runs.save()
    lines = keyed.select("row_key", F.posexplode("line_keys").alias("at", "line_key")).filter("line_key is not null")
    dropped = (lines.join(runs.frequent(min_docs), "line_key", "left_semi")
               .groupBy("row_key").agg(F.array_sort(F.collect_set("at")).alias("dropped")))
    at = F.coalesce("dropped", F.array().cast("array<int>"))
    # The columns of the input travel as one, so none can clash with those added here.
    split = docs.select(row_key.alias("row_key"), F.struct(*docs.columns).alias("row")).join(dropped, "row_key", "left")
    lines = text_lines(F.col("row.text"))
    ends = F.concat(at, F.array(F.size(lines)))  # the kept lines lie in the gaps between dropped ones
    after = F.concat(F.array(F.lit(0)), F.transform(at, lambda i: i + 1))
    kept = F.flatten(F.transform(F.arrays_zip(after.alias("a"), ends.alias("b")),
                                 lambda gap: F.slice(lines, gap["a"] + 1, gap["b"] - gap["a"])))
    text = F.when(F.size(at) == 0, F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return split.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
                        F.size(lines).cast("long").alias("n_lines"), F.size(at).cast("long").alias("n_dropped"))


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and a digest of each document after lines shared by ten documents are dropped."""
    cleaned = drop_frequent_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
