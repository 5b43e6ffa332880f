"""Writing and reading the warehouse's tables.

Tables are Parquet directories.  A set of tables is published atomically
through a commit log: each build writes its files under folders of its own,
checks them, and only then writes one commit entry.  Readers take the newest
committed build, so they see the previous build or the new one, never a mix,
and a failed build leaves the previous one in place.  A build can add to tables
and share the files of earlier ones.  The log is itself written with Spark, so
it works on any file system Spark can write to.

The fact table is split by year of its date key (``sales_year``), so a
date-range read touches only the years it needs, and is laid out inside
each year for lookups by customer, product, geography and channel.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import add
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martforge.operators.keys import assign_dense_keys
from martforge.schemas import FACT_COLUMNS
from martforge.session import checkpoint, join_path, new_run_id

LOOKUP_COLUMNS = ["customer_surr_id", "product_surr_id", "geography_id"]
ROWS_PER_FILE = 1_000_000
_MOST_BITS = 5  # each lookup column is cut into 32 ranges at most
_BOUNDS = "_bounds"  # readers of the facts skip folders that begin with an underscore


def fill_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each omitted column with its default; supplied NULLs stay NULL."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, value)
    return df


def append_by_name(df: DataFrame, target: str) -> None:
    """Append ``df`` to the Parquet table at ``target`` matching columns by name.

    The target's column order wins; a column the batch lacks is written as
    NULL of the target's type.  Nothing is cast between different columns.
    """
    spark = df.sparkSession
    try:
        schema = spark.read.parquet(target).schema
    except AnalysisException as error:
        if not _missing(error):
            raise
        df.write.mode("append").parquet(target)
        return
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    df.select(*cols).write.mode("append").parquet(target)


# -- the fact layout -------------------------------------------------------

def with_sales_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("sales_year", (F.col("date_id") / 10000).cast("int"))


def _missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def interleave(ranks: Sequence[Column], bits: int) -> Column:
    """One number from the lowest ``bits`` bits of several ranks, taken in turn.

    Rows that are close in it are close in every rank.
    """
    out = F.lit(0).cast("long")
    for i in range(bits):
        for j, rank in enumerate(ranks):
            out = out.bitwiseOR(F.shiftleft(F.shiftright(rank, i).bitwiseAND(1).cast("long"), i * len(ranks) + j))
    return out


def _rank(column: str, cuts: Sequence[int]) -> Column:
    """How many of the cut points lie below a value; a missing value counts as the smallest."""
    return reduce(add, [F.coalesce(F.col(column) > cut, F.lit(False)).cast("int") for cut in sorted(set(cuts))], F.lit(0))


def _laid_out(fact: DataFrame, files_per_year: int | None) -> tuple[DataFrame, int]:
    """Adds the number of the file that each fact belongs to, and says how many files there are.

    Each lookup column is cut into ranges of equal row counts, whatever its
    values are.  Channel and interleaved ranges form cells.  The files of a year
    take its cells in order, with as many rows each; a large cell is dealt over
    several files by a hash.
    """
    rows = fact.groupBy("sales_year").count().collect()  # one row per year
    files = {r["sales_year"]: min(r["count"], files_per_year or -(-r["count"] // ROWS_PER_FILE)) for r in rows}
    if not files:
        return fact.withColumn("_file", F.lit(0)), 1
    # About two ranges for each file's share of a column.
    bits = min(_MOST_BITS, 1 + -(-max(files.values()).bit_length() // len(LOOKUP_COLUMNS)))
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = fact.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in LOOKUP_COLUMNS]).first()
    cell = interleave([_rank(c, cuts[c] or []) for c in LOOKUP_COLUMNS], bits)
    cell = F.when(F.col("channel") == "Online", cell).otherwise(cell + (1 << bits * len(LOOKUP_COLUMNS)))
    fact = fact.withColumn("_cell", cell)
    firsts = dict(zip(sorted(files), accumulate([0] + [files[y] for y in sorted(files)])))
    years = fact.sparkSession.createDataFrame(
        [(r["sales_year"], r["count"], files[r["sales_year"]], firsts[r["sales_year"]]) for r in rows],
        "sales_year int, _total long, _files long, _first long")
    # At most 2 ** (1 + 3 * _MOST_BITS) cells a year, whatever the number of facts.
    cells = fact.groupBy("sales_year", "_cell").agg(F.count("*").alias("_rows")).withColumn(
        "_before", F.expr("sum(_rows) OVER (PARTITION BY sales_year ORDER BY _cell) - _rows")).join(F.broadcast(years), "sales_year")
    inside = F.pmod(F.xxhash64("sales_id"), F.lit(1 << 20)) / (1 << 20) * F.col("_rows")
    number = F.floor((F.col("_before") + inside) * F.col("_files") / F.col("_total"))
    placed = fact.join(F.broadcast(cells), ["sales_year", "_cell"]).withColumn(
        "_file", (F.col("_first") + F.least(number, F.col("_files") - 1)).cast("int"))
    return placed.select(*fact.columns, "_file"), sum(files.values())


def write_fact(fact: DataFrame, path: str, clustered: bool = True, files_per_year: int | None = None) -> None:
    """Write the fact split by ``sales_year``; optionally laid out for lookups.

    Laid out, each file covers a narrow slice of every lookup column.  A small
    table beside the facts holds the least and largest value of those columns
    in each file, so that a lookup opens only files that can match; Bloom
    filters on the columns then skip row groups.
    """
    spark = fact.sparkSession
    df = with_sales_year(fact)
    if not clustered:
        n = files_per_year or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.repartitionByRange(n, "sales_year", "sales_id").write.mode("overwrite").partitionBy("sales_year").parquet(path)
    else:
        placed, files = _laid_out(df, files_per_year)
        blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in LOOKUP_COLUMNS + ["channel"]}
        placed.repartitionById(files, "_file").sortWithinPartitions("_file", *LOOKUP_COLUMNS).drop("_cell", "_file").write.mode(
            "overwrite").options(**blooms).partitionBy("sales_year").parquet(path)
    try:
        read_fact(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # Without facts there is no partition; an empty file gives readers the columns.
        spark.createDataFrame([], df.schema).coalesce(1).write.mode("append").parquet(path)
    if clustered:
        bounds = [f(c).alias(f"{name}_{c}") for c in LOOKUP_COLUMNS + ["channel"] for name, f in (("low", F.min), ("high", F.max))]
        read_fact(spark, path).groupBy(F.col("_metadata.file_path").alias("file")).agg(*bounds).coalesce(1).write.mode(
            "overwrite").parquet(join_path(path, _BOUNDS))


def read_fact(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return read_paths(spark, [path] if isinstance(path, str) else path)


def read_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One table from the folders of the builds that wrote parts of it."""
    if len(paths) == 1:
        return spark.read.parquet(*paths)
    bases = {path.rsplit("/", 1)[0] for path in paths}
    if len(bases) > 1:
        return spark.read.parquet(*paths)
    return spark.read.option("basePath", *bases).parquet(*paths).drop("build", "bucket")


# -- tables in key buckets ---------------------------------------------------

def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, key: str, buckets: int, path: str) -> dict[int, str]:
    """Write rows into one folder for each bucket of their key; the folders by bucket.

    A table without rows gets one empty file, in bucket -1, that tells its columns.
    """
    placed = df.withColumn("bucket", bucket_of(key, buckets))
    placed.repartitionById(buckets, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    found = [r["bucket"] for r in df.sparkSession.read.schema(placed.schema).parquet(path).select("bucket").distinct().collect()]
    if not found:
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").parquet(join_path(path, "bucket=-1"))
    return {b: join_path(path, f"bucket={b}") for b in found or [-1]}


def by_bucket(paths: Sequence[str]) -> dict[int, str]:
    return {int(path.rsplit("=", 1)[1]): path for path in paths}


def scan_date_range(spark: SparkSession, path: str | Sequence[str], lo: int, hi: int) -> DataFrame:
    """Facts with lo <= date_id < hi, reading only the years the range meets.

    The year predicate is what prunes partitions; the date_id predicate
    alone would not.
    """
    df = read_fact(spark, path)
    if hi <= lo:
        return df.where(F.lit(False)).select(*FACT_COLUMNS)
    first_year, last_year = lo // 10000, (hi - 1) // 10000
    return (df.where((F.col("sales_year") >= first_year) & (F.col("sales_year") <= last_year))
            .where((F.col("date_id") >= lo) & (F.col("date_id") < hi))
            .select(*FACT_COLUMNS))


def file_bounds(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The least and largest value of each lookup column in each file of the laid-out fact."""
    return spark.read.parquet(*[join_path(p, _BOUNDS) for p in ([path] if isinstance(path, str) else path)])


def may_hold(column: str, value: Column) -> Column:
    """Whether a file, by its bounds, can hold facts with this value."""
    return (F.col(f"low_{column}") <= value) & (value <= F.col(f"high_{column}"))


def scan_by_key(spark: SparkSession, path: str | Sequence[str], column: str, value) -> DataFrame:
    """Facts whose ``column`` equals ``value``, from the files that can hold them."""
    if column not in LOOKUP_COLUMNS + ["channel"]:
        raise ValueError(f"not a lookup column: {column}")
    files = [unquote(r["file"]) for r in file_bounds(spark, path).where(may_hold(column, F.lit(value))).select("file").collect()]
    facts = spark.read.schema(read_fact(spark, path).schema).parquet(*files) if files else read_fact(spark, path)
    return facts.where(F.col(column) == F.lit(value)).select(*FACT_COLUMNS)


def lookup_costs(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """How many files a lookup reads, and how many hold what it looks for, on average over all values of a column."""
    facts = checkpoint(read_fact(spark, path).select(*LOOKUP_COLUMNS, F.col("_metadata.file_path").alias("file")), "lookup-values")
    bounds = file_bounds(spark, path)
    files = bounds.count()
    parts = []
    for c in LOOKUP_COLUMNS:
        values = facts.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
            F.count_distinct("file").alias("needed"))
        values = assign_dense_keys(values, ["value"], "rank")
        # A lookup reads a file for each value from its least to its largest one; ranks tell how many these are.
        low = values.select(F.col("value").alias(f"low_{c}"), F.col("rank").alias("first"))
        high = values.select(F.col("value").alias(f"high_{c}"), F.col("rank").alias("last"))
        reads = bounds.join(low, f"low_{c}").join(high, f"high_{c}").agg(F.sum(F.col("last") - F.col("first") + 1).alias("reads"))
        needs = values.agg(F.count("*").alias("distinct_values"), F.sum("needed").alias("needs"))
        mean = lambda total: F.coalesce(F.col(total) / F.col("distinct_values"), F.lit(0.0))
        # Two tables of one row each.
        parts.append(needs.crossJoin(reads).select(
            F.lit(c).alias("column_name"), "distinct_values", F.lit(files).cast("long").alias("files"),
            F.when(F.col("distinct_values") > 0, mean("needs")).otherwise(0.0).alias("files_needed"),
            F.when(F.col("distinct_values") > 0, mean("reads")).otherwise(0.0).alias("files_read")))
    return reduce(DataFrame.unionByName, parts)


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_fact(spark, path).groupBy("sales_year").agg(F.count(F.lit(1)).alias("row_count"))


# -- atomic publishing ------------------------------------------------------

class PublishError(RuntimeError):
    """A build failed its checks and was not published."""


class Catalog:
    """A set of tables published together under ``root``.

    A build writes folders ``root/tables/<table>/build=<build_id>`` and then one
    entry of the commit log, ``root/_commits/entry=<build_id>``.  The entry names
    the folders (or files) that make up every table from then on.  A build may
    replace a table, add to it, or leave it as it was; what it leaves or adds to
    is not copied.  One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._drafts: dict[str, dict[str, list[str]]] = {}

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(join_path(self.root, "_commits"))
        except AnalysisException as error:
            if not _missing(error):
                raise
            return None

    def _newest(self):
        commits = self._commits()
        return commits.orderBy(F.desc("seq")).first() if commits is not None else None

    def current_build(self) -> str | None:
        newest = self._newest()
        return newest["build_id"] if newest else None

    def builds(self) -> list[str]:
        """All committed builds, in order."""
        commits = self._commits()
        return [] if commits is None else [r["build_id"] for r in commits.select("seq", "build_id").orderBy("seq").collect()]

    def has(self, build_id: str) -> bool:
        commits = self._commits()
        return commits is not None and commits.where(F.col("build_id") == build_id).limit(1).count() > 0

    def tables(self, build_id: str | None = None) -> dict[str, list[str]]:
        """The paths of every table as of a build, by default the current one."""
        if build_id in self._drafts:
            return self._drafts[build_id]
        row = self._newest() if build_id is None else self._commits().where(F.col("build_id") == build_id).first()
        return dict(row["tables"]) if row else {}

    def paths(self, name: str, build_id: str | None = None) -> list[str]:
        found = self.tables(build_id).get(name)
        if not found:
            raise LookupError(f"no table {name} published under {self.root}")
        return found

    def data_path(self, name: str, build_id: str) -> str:
        """Where a build writes its part of a table."""
        return join_path(self.root, "tables", name, f"build={build_id}")

    def read(self, name: str, build_id: str | None = None) -> DataFrame:
        return read_paths(self.spark, self.paths(name, build_id))

    def pinned(self) -> Callable[[str], DataFrame]:
        """A reader of the tables of the build that is current now, whatever is published later."""
        tables = self.tables()
        return lambda name: read_paths(self.spark, tables[name])

    def publish(self, writers: Mapping[str, Callable[[str], None]], validate: Callable[[str], None] | None = None,
                build_id: str | None = None, added: Collection[str] = (),
                paths: Mapping[str, list[str]] | None = None) -> str:
        """Write every table, validate the build, then commit it in one entry.

        ``writers`` maps a table name to a function writing it at a path; the
        tables in ``added`` keep what they held before.  ``paths`` gives tables
        made up of existing files; what a writer writes for them comes on top.
        ``validate`` receives the build id and raises to refuse the build; the
        previous build then stays current.
        """
        build = build_id or new_run_id()
        newest = self._newest()
        tables = (dict(newest["tables"]) if newest else {}) | dict(paths or {})
        for name, write in writers.items():
            path = self.data_path(name, build)
            write(path)
            kept = tables.get(name, []) if name in added or name in (paths or {}) else []
            tables[name] = [*kept, path]
        self._drafts[build] = tables
        if validate is not None:
            validate(build)
        entry = self.spark.createDataFrame([(build, newest["seq"] + 1 if newest else 0, tables)],
                                           "build_id string, seq long, tables map<string, array<string>>")
        entry.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(
            join_path(self.root, "_commits", f"entry={build}"))
        return build
