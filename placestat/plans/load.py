"""Loading the flat export into the star schema.

* ``run_star_load`` validates the export, builds six dimensions and a
  numbered fact table in the declared tables of the warehouse, or writes
  nothing at all when a dimension id has two names.  With clean names, every
  id has one, and no spelling blocks the load.
* ``run_incremental_load`` loads export files not loaded before.  A run lists
  its files last, so one that stops part-way leaves no rows behind and a rerun
  loads every file exactly once.
* ``run_upsert`` keeps one current estimate per grain and merges it into
  the stored current-fact table.
* ``run_withdrawal`` takes recalled files out of both again, for good.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placestat.functions.rules import DIMENSIONS, GRAIN, bad_rows, good_rows, is_good
from placestat.operators import dimensions as D
from placestat.operators import quality as Q
from placestat.operators import revisions as R
from placestat.operators import star as S
from placestat.operators.numbering import with_dense_id
from placestat.plans.star import GOOD_CONDITION_SQL, GOOD_ROWS_SQL
from placestat.session import new_work_dir
from placestat.sources.warehouse import LOAD, Warehouse, new_load, of_load
from placestat.sources.tables import OPTIONAL_EXPORT_COLUMNS, read_export, read_registry

FACT_TABLE = "fact_disease_burden"
QUARANTINE = "quarantine"
LEDGER = "loaded_files"
CURRENT = "current_facts"
CURRENT_VERSIONS = "current_versions"
WITHDRAWN = "withdrawn_files"
#: What the last withdrawal changed in the current facts.
WITHDRAWAL_CHANGES = "withdrawal_changes"

FACT_COLUMNS = [
    "cause_id",
    "location_id",
    "measure_id",
    "metric_id",
    "age_id",
    "sex_id",
    "year",
    "val",
    "upper",
    "lower",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("fact_id", T.LongType()),
        T.StructField("cause_id", T.IntegerType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("measure_id", T.IntegerType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("age_id", T.IntegerType()),
        T.StructField("sex_id", T.IntegerType()),
        T.StructField("year", T.ShortType()),
        T.StructField("val", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
    ]
)


#: Columns of the location dimension that other jobs fill in.
LOCATION_DETAILS = ("region", "iso3_code")
#: Rows read and stored per table by the last star load.
LOAD_COUNTS = "load_counts"
#: Facts of the incremental load, with the load that added them.
LOADED_FACTS = "loaded_facts"
LOADED_QUARANTINE = "loaded_quarantine"

#: The star schema: columns of each table.
STAR_TABLES = {
    "dim_cause": "cause_id int, cause_name string",
    "dim_location": "location_id bigint, location_name string, region string, iso3_code string",
    "dim_measure": "measure_id int, measure_name string",
    "dim_metric": "metric_id int, metric_name string",
    "dim_age": "age_id int, age_name string",
    "dim_sex": "sex_id int, sex_name string",
    FACT_TABLE: (
        "fact_id bigint, cause_id int, location_id bigint, measure_id int, metric_id int, age_id int, sex_id int, "
        "year smallint, val double, upper double, lower double"
    ),
}

#: The stored facts with the names of their keys; ``{db}`` is the database.
STAR_QUERY = """
SELECT f.cause_id, c.cause_name, f.location_id, l.location_name, l.region, l.iso3_code,
       me.measure_name, mt.metric_name, a.age_name, s.sex_name, f.year, f.val, f.upper, f.lower
FROM {db}.fact_disease_burden f
JOIN {db}.dim_cause c ON c.cause_id = f.cause_id
JOIN {db}.dim_location l ON l.location_id = f.location_id
JOIN {db}.dim_measure me ON me.measure_id = f.measure_id
JOIN {db}.dim_metric mt ON mt.metric_id = f.metric_id
JOIN {db}.dim_age a ON a.age_id = f.age_id
JOIN {db}.dim_sex s ON s.sex_id = f.sex_id
"""


def dim_name(word: str) -> str:
    return f"dim_{word}"


def drop_optional_columns(export: DataFrame) -> DataFrame:
    """The export without its optional population-group columns, if present."""
    return export.drop(*OPTIONAL_EXPORT_COLUMNS)


def merged_locations(locations: DataFrame, stored: DataFrame) -> DataFrame:
    """The location dimension with the export's places and the stored ones.

    Places of the export take its names; region and code are kept.  Stored places
    that the export lacks stay as they are.
    """
    known = stored.select("location_id", F.col("location_name").alias("_stored"), *LOCATION_DETAILS)
    merged = locations.join(known.dropDuplicates(["location_id"]), "location_id", "full_outer")
    return merged.select("location_id", F.coalesce("location_name", "_stored").alias("location_name"), *LOCATION_DETAILS)


def fact_rows(good: DataFrame, *others: str) -> DataFrame:
    return good.select(
        *[F.col(c).cast("smallint").alias(c) if c == "year" else F.col(c) for c in FACT_COLUMNS], *others
    )


def numbered_facts(facts: DataFrame) -> DataFrame:
    return with_dense_id(facts, "fact_id").select("fact_id", *FACT_COLUMNS)


@dataclass
class StarLoad:
    # Numbered once they are written.
    facts: DataFrame
    dimensions: dict[str, DataFrame]
    quarantine: DataFrame
    key_violations: DataFrame
    written: bool
    # (table_name, n_rows): rows read from the export and rows now stored per
    # table; only the export row when nothing was written.
    row_counts: DataFrame


def stored_row_counts(export: DataFrame, store: Warehouse | None, names: list[str]) -> DataFrame:
    """Rows read from the export and rows stored in each named table."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )

    out = counted(export, "export")
    for name in names if store is not None else []:
        out = out.unionByName(counted(store.read(name), name))
    return out


def run_star_load(export: DataFrame, store: Warehouse, clean_names: bool = False) -> StarLoad:
    """Validate and split the export into the tables of ``STAR_TABLES``.

    Every dimension id needs one name.  As exported, ids with two names block the
    load, and nothing is written (the primary-key check).  With ``clean_names``
    every id gets one correctly spelled name, so nothing is blocked.  Rows read and
    stored per table are stored as well, as ``load_counts``.
    """
    good = good_rows(export)
    # Distinct names are bounded by the six vocabularies; kept so that the key
    # check and the six dimension writes share one pass over the export.
    pairs = D.conformed_names(good).drop("n_spellings") if clean_names else D.dimension_pairs(good)
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    dims = {dim_name(w): D.dimension_table(pairs, w) for w, _, _ in DIMENSIONS}
    violations = D.check_primary_key(pairs)
    if not violations.isEmpty():
        return StarLoad(fact_rows(good), dims, bad_rows(export), violations, False, stored_row_counts(export, None, []))
    store.declare(STAR_TABLES)
    facts = numbered_facts(fact_rows(good))
    location = dim_name("location")
    dims[location] = merged_locations(dims[location], store.read(location))
    for name, df in dims.items():
        store.replace(name, df)
    store.replace(FACT_TABLE, facts)
    store.replace(QUARANTINE, bad_rows(export))
    store.replace(LOAD_COUNTS, stored_row_counts(export, store, [*dims, FACT_TABLE, QUARANTINE]))
    violations = store.spark.createDataFrame([], violations.schema)
    pairs.unpersist()
    dims = {name: store.read(name) for name in dims}
    return StarLoad(store.read(FACT_TABLE), dims, store.read(QUARANTINE), violations, True, store.read(LOAD_COUNTS))


def row_counts(export: DataFrame) -> DataFrame:
    """Rows read, quarantined and written per table by the star load."""
    totals = export.agg(
        F.count("*").alias("export"),
        F.sum(F.when(is_good(), 0).otherwise(1)).alias(QUARANTINE),
        F.sum(F.when(is_good(), 1).otherwise(0)).alias(FACT_TABLE),
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("table_name"),
                        F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("n_rows"),
                    )
                    for name in ("export", QUARANTINE, FACT_TABLE)
                ]
            )
        )
    )
    words = [w for w, _, _ in DIMENSIONS]
    per_dim = (
        D.dimension_pairs(good_rows(export))
        .groupBy()
        .pivot("dimension", words)
        .count()
        .select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(dim_name(w)).alias("table_name"),
                            F.coalesce(F.col(w), F.lit(0)).cast("bigint").alias("n_rows"),
                        )
                        for w in words
                    ]
                )
            )
        )
    )
    return totals.unionByName(per_dim)


# -- incremental load --------------------------------------------------------
def _new_dimension_rows(good: DataFrame) -> DataFrame:
    """One (dimension, id, name) per id of these rows: the name of the latest
    export, ties to the greatest name."""
    # Combined by name first, which needs no sorting of the unfolded rows.
    unfolded = good.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(w).alias("dimension"),
                        F.col(i).cast("bigint").alias("id"),
                        F.col(n).alias("name"),
                        F.col("exported_at").alias("exported_at"),
                    )
                    for w, i, n in DIMENSIONS
                ]
            )
        )
    )
    names = unfolded.groupBy("dimension", "id", "name").agg(F.max("exported_at").alias("exported_at"))
    return names.groupBy("dimension", "id").agg(
        F.max(F.struct("exported_at", "name")).getField("name").alias("name")
    )


def run_incremental_load(
    export: DataFrame,
    store: Warehouse,
    max_files: int | None = None,
    fail_before_commit: bool = False,
) -> int:
    """Load up to ``max_files`` export files not loaded yet; return how many.

    A run writes facts, quarantined rows and new dimension rows, and lists its files
    in the ledger last.  Rows of runs that the ledger doesn't list don't count.  Of
    two runs that load a file at the same time, the one listed first counts.
    ``fail_before_commit`` stops the run before it lists its files, as a crash would.
    """
    # Lists of files go to every task, so that the rows needn't be dealt by file.
    pending = export.join(F.broadcast(loaded_files(store).select("source_file")), "source_file", "left_anti")
    pending = without_withdrawn(pending, store)
    if max_files is not None:
        files = pending.select("source_file").distinct().orderBy("source_file").limit(max_files)
        pending = pending.join(F.broadcast(files), "source_file", "left_semi")
    per_file = pending.groupBy("source_file").agg(
        F.count("*").alias("rows_read"),
        F.sum(F.when(is_good(), 1).otherwise(0)).cast("bigint").alias("rows_loaded"),
        F.sum(F.when(is_good(), 0).otherwise(1)).cast("bigint").alias("rows_rejected"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    n_files = per_file.count()
    if n_files == 0:
        per_file.unpersist()
        return 0
    good, load = good_rows(pending), new_load()
    start = loaded_facts(store).agg(F.max("fact_id")).first()[0] or 0
    facts = with_dense_id(fact_rows(good, "source_file"), "fact_id", start)
    # One row per dimension id: kept so the six appends share one pass.
    new_dims = _new_dimension_rows(good).persist(StorageLevel.MEMORY_AND_DISK)
    store.declare({name: columns for name, columns in STAR_TABLES.items() if name != FACT_TABLE})
    for w, i, _ in DIMENSIONS:
        rows = D.dimension_table(new_dims, w)
        rows = rows.join(store.read(dim_name(w)).select(i), i, "left_anti")
        if w == "location":
            rows = rows.withColumns({c: F.lit(None).cast("string") for c in LOCATION_DETAILS})
        store.append(dim_name(w), rows)
    store.append(LOADED_FACTS, of_load(facts, load))
    store.append(LOADED_QUARANTINE, of_load(bad_rows(pending), load))
    try:
        if fail_before_commit:
            raise RuntimeError("stopped before the files were listed")
        listed_at = F.current_timestamp().alias("listed_at")
        store.append(LEDGER, of_load(per_file, load).select("*", listed_at).coalesce(1))
    finally:
        new_dims.unpersist()
        per_file.unpersist()
    return n_files


def without_withdrawn(rows: DataFrame, store: Warehouse) -> DataFrame:
    """Rows of files that weren't withdrawn."""
    if not store.exists(WITHDRAWN):
        return rows
    return rows.join(F.broadcast(store.read(WITHDRAWN)), "source_file", "left_anti").select(*rows.columns)


def _ledger(store: Warehouse) -> DataFrame:
    """The listing that counts for each loaded file: the first one."""
    schema = T.StructType([*LEDGER_SCHEMA, T.StructField(LOAD, T.StringType()), T.StructField("listed_at", T.TimestampType())])
    rows = without_withdrawn(store.read(LEDGER, schema), store)
    first = F.min_by(F.struct(*rows.columns), F.struct("listed_at", LOAD)).alias("first")
    return rows.groupBy("source_file").agg(first).select("first.*")


def loaded_files(store: Warehouse) -> DataFrame:
    return _ledger(store).select(*LEDGER_SCHEMA.names)


def loaded_facts(store: Warehouse) -> DataFrame:
    """Stored facts of all loaded files."""
    if not store.exists(LOADED_FACTS):
        return store.spark.createDataFrame([], FACT_SCHEMA)
    listed = _ledger(store).select("source_file", LOAD)
    return store.read(LOADED_FACTS).join(F.broadcast(listed), ["source_file", LOAD], "left_semi").select(*FACT_SCHEMA.names)


def run_upsert(export: DataFrame, store: Warehouse) -> DataFrame:
    """Merge the export's estimates into the stored current-fact table.

    All versions of a grain are kept in a table that is only added to; the current
    facts are the latest of them, so no order of merging loses an estimate.
    """
    incoming = R.file_versions(export)
    if store.exists(CURRENT_VERSIONS):
        incoming = incoming.join(store.read(CURRENT_VERSIONS), incoming.columns, "left_anti")
    store.append(CURRENT_VERSIONS, incoming)
    return _replace_current(store)


def _replace_current(store: Warehouse) -> DataFrame:
    store.replace(CURRENT, R.latest_versions(without_withdrawn(store.read(CURRENT_VERSIONS), store)))
    return store.read(CURRENT)


def run_withdrawal(files: DataFrame, store: Warehouse) -> DataFrame:
    """Take files (``source_file``) out of the stored facts and current estimates.

    The files are listed as withdrawn first: from then on no reader counts their rows
    and no load takes them, so a run that stops part-way can be repeated.  Returns one
    row per grain whose current estimate came from a withdrawn file, with the one that
    is current now, if any.  The history of versions keeps all files.
    """
    known = store.read(WITHDRAWN, "source_file string")
    store.append(WITHDRAWN, files.select("source_file").distinct().join(known, "source_file", "left_anti").coalesce(1))
    for table in (LOADED_FACTS, LOADED_QUARANTINE):
        if store.exists(table):
            store.replace(table, without_withdrawn(store.read(table), store))
    withdrawn = F.broadcast(store.read(WITHDRAWN).distinct().withColumn("withdrawn", F.lit(True)))
    versions = store.read(CURRENT_VERSIONS).join(withdrawn, "source_file", "left")
    found = R.withdrawn_estimates(versions.withColumn("withdrawn", F.coalesce("withdrawn", F.lit(False))))
    # Kept, since both tables come from it.
    found = found.persist(StorageLevel.MEMORY_AND_DISK)
    store.replace(CURRENT, R.remaining_estimates(found))
    changes = found.filter("old.withdrawn").select(
        *[F.col(c).cast("int").alias(c) if c == "year" else F.col(c) for c in GRAIN],
        F.col("old.val").alias("withdrawn_val"),
        F.col("old.source_file").alias("withdrawn_file"),
        F.col("new.val").alias("restored_val"),
        F.col("new.source_file").alias("restored_file"),
        F.col("new.exported_at").alias("restored_exported_at"),
    )
    store.replace(WITHDRAWAL_CHANGES, changes)
    found.unpersist()
    return store.read(WITHDRAWAL_CHANGES)


# -- queries -----------------------------------------------------------------
def load_star_schema(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    store = Warehouse(spark, store_root or new_work_dir(spark, "warehouse"))
    load = run_star_load(read_export(spark, data_dir), store)
    # A blocked load still shows the facts that it would write.
    return load.facts if load.written else numbered_facts(load.facts)


def row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_counts(read_export(spark, data_dir))


def incremental_export_load(
    spark: SparkSession, data_dir: str, store_root: str | None = None, max_files: int | None = None
) -> DataFrame:
    store = Warehouse(spark, store_root or new_work_dir(spark, "incremental"))
    export = read_export(spark, data_dir)
    while run_incremental_load(export, store, max_files=max_files):
        if max_files is None:
            break
    return loaded_files(store)


def stored_star_join(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the export files that aren't stored yet, then join the stored facts to their dimensions."""
    store = Warehouse(spark, store_root or new_work_dir(spark, "star"))
    run_incremental_load(read_export(spark, data_dir), store)
    return S.stored_star(loaded_facts(store), {w: store.read(dim_name(w)) for w, _, _ in DIMENSIONS})


def conform_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One correctly spelled name per dimension id of the export's good rows."""
    return D.conformed_names(good_rows(read_export(spark, data_dir)))


def stored_star_query(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the export under clean names, then answer the star query from the stored tables."""
    store = Warehouse(spark, store_root or new_work_dir(spark, "star"))
    store.declare(STAR_TABLES)
    location = dim_name("location")
    known = store.read(location).select("location_id")
    store.append(location, read_registry(spark, data_dir).join(known, "location_id", "left_anti"))
    run_star_load(read_export(spark, data_dir), store, clean_names=True)
    return spark.sql(STAR_QUERY.format(db=store.database))


def upsert_revised_estimates(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    store = Warehouse(spark, store_root or new_work_dir(spark, "current"))
    return run_upsert(read_export(spark, data_dir), store)


def withdraw_export_files(
    spark: SparkSession, data_dir: str, store_root: str | None = None, exported_since: str = "2025-04-01T00:00:00Z"
) -> DataFrame:
    """Load the export, then take back every file with a row exported at or after a time."""
    store = Warehouse(spark, store_root or new_work_dir(spark, "withdrawal"))
    export = read_export(spark, data_dir)
    run_incremental_load(export, store)
    run_upsert(export, store)
    recalled = export.filter(F.col("exported_at") >= F.lit(exported_since).cast("timestamp"))
    return run_withdrawal(recalled, store)


def drop_optional_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_optional_columns(read_export(spark, data_dir))


def extract_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dimension_pairs(read_export(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.check_primary_key(D.dimension_pairs(read_export(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.check_foreign_keys(read_export(spark, data_dir), read_registry(spark, data_dir))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_column_rules(read_export(spark, data_dir))


def exact_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.exact_repeat_rows(read_export(spark, data_dir))


def interval_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.interval_consistency(read_export(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.export_file_summary(read_export(spark, data_dir))


def approx_distinct_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_distinct_grains(read_export(spark, data_dir))


def approx_val_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_val_quantiles(read_export(spark, data_dir))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revision_changes(read_export(spark, data_dir))


# SQL stating the result (DuckDB) over tables registered as views under their names.

_DIMENSION_PAIRS_SQL = """
SELECT 'cause' AS dimension, CAST(cause_id AS BIGINT) AS id, cause_name AS name FROM {src}
UNION SELECT 'location', CAST(location_id AS BIGINT), location_name FROM {src}
UNION SELECT 'measure', CAST(measure_id AS BIGINT), measure_name FROM {src}
UNION SELECT 'metric', CAST(metric_id AS BIGINT), metric_name FROM {src}
UNION SELECT 'age', CAST(age_id AS BIGINT), age_name FROM {src}
UNION SELECT 'sex', CAST(sex_id AS BIGINT), sex_name FROM {src}
"""

_LATEST_NAMES_SQL = """
JOIN (SELECT {word}_id, {word}_name FROM good
      QUALIFY row_number() OVER (PARTITION BY {word}_id ORDER BY exported_at DESC, {word}_name DESC) = 1
) {word} ON {word}.{word}_id = f.{word}_id"""

STORED_STAR_SQL = f"""
WITH good AS ({GOOD_ROWS_SQL})
SELECT cause.cause_name, location.location_name, measure.measure_name, metric.metric_name,
       age.age_name, sex.sex_name, f.year, f.val, f.upper, f.lower
FROM good f {"".join(_LATEST_NAMES_SQL.format(word=word) for word, _, _ in DIMENSIONS)}
"""

# A name's characters as bytes, decoded as UTF-8; null where that isn't possible.
_MEANT_SQL = """CASE WHEN list_max(list_transform(range(1, length(spelling) + 1), lambda i: unicode(substring(spelling, i, 1)))) < 256
  THEN TRY(decode(unhex(list_aggregate(list_transform(
    range(1, length(spelling) + 1), lambda i: format('{:02x}', unicode(substring(spelling, i, 1)))), 'string_agg', '')))) END"""

_SPELLINGS_SQL = " UNION ALL ".join(
    f"SELECT '{word}' AS dimension, CAST({key} AS BIGINT) AS id, {name} AS spelling, exported_at FROM good"
    for word, key, name in DIMENSIONS
)

CONFORM_DIMENSIONS_SQL = f"""
WITH good AS ({GOOD_ROWS_SQL}),
spellings AS (SELECT dimension, id, spelling, max(exported_at) AS last FROM ({_SPELLINGS_SQL}) GROUP BY ALL),
cleaned AS (SELECT *, trim(coalesce({_MEANT_SQL}, spelling), ' ') AS name FROM spellings)
SELECT dimension, id, name, n_spellings FROM (
  SELECT dimension, id, name, CAST(count(*) OVER (PARTITION BY dimension, id) AS INTEGER) AS n_spellings,
         row_number() OVER (PARTITION BY dimension, id ORDER BY last DESC, name DESC) AS rn
  FROM cleaned)
WHERE rn = 1
"""

STORED_STAR_QUERY_SQL = f"""
WITH names AS ({CONFORM_DIMENSIONS_SQL}), stored AS ({GOOD_ROWS_SQL})
SELECT f.cause_id, c.name AS cause_name, f.location_id, l.name AS location_name, r.region, r.iso3_code,
       me.name AS measure_name, mt.name AS metric_name, a.name AS age_name, s.name AS sex_name,
       f.year, f.val, f.upper, f.lower
FROM stored f LEFT JOIN location_registry r ON r.location_id = f.location_id
JOIN names c ON c.dimension = 'cause' AND c.id = f.cause_id
JOIN names l ON l.dimension = 'location' AND l.id = f.location_id
JOIN names me ON me.dimension = 'measure' AND me.id = f.measure_id
JOIN names mt ON mt.dimension = 'metric' AND mt.id = f.metric_id
JOIN names a ON a.dimension = 'age' AND a.id = f.age_id
JOIN names s ON s.dimension = 'sex' AND s.id = f.sex_id
"""

EXTRACT_DIMENSION_SQL = _DIMENSION_PAIRS_SQL.format(src="burden_rows")

CHECK_PRIMARY_KEY_SQL = f"""
SELECT dimension, id, CAST(count(*) AS INTEGER) AS n_names, list_sort(list(name)) AS names
FROM ({EXTRACT_DIMENSION_SQL})
GROUP BY dimension, id
HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT location_id, count(*) AS n_rows
FROM burden_rows
WHERE location_id NOT IN (SELECT location_id FROM location_registry)
GROUP BY location_id
"""

CHECK_COLUMN_RULES_SQL = """
SELECT rule, CAST(n AS BIGINT) AS n_rows FROM (
  SELECT
    count(*) FILTER (WHERE val IS NULL) AS val_null,
    count(*) FILTER (WHERE upper IS NULL) AS upper_null,
    count(*) FILTER (WHERE lower IS NULL) AS lower_null,
    count(*) FILTER (WHERE isnan(val)) AS val_nan,
    count(*) FILTER (WHERE isnan(upper)) AS upper_nan,
    count(*) FILTER (WHERE isnan(lower)) AS lower_nan,
    count(*) FILTER (WHERE year NOT BETWEEN -32768 AND 32767) AS year_range,
    count(*) FILTER (WHERE length(cause_name) > 200) AS cause_name_length,
    count(*) FILTER (WHERE length(location_name) > 200) AS location_name_length,
    count(*) FILTER (WHERE length(measure_name) > 100) AS measure_name_length,
    count(*) FILTER (WHERE length(metric_name) > 50) AS metric_name_length,
    count(*) FILTER (WHERE length(age_name) > 50) AS age_name_length,
    count(*) FILTER (WHERE length(sex_name) > 20) AS sex_name_length
  FROM burden_rows
) UNPIVOT (n FOR rule IN (val_null, upper_null, lower_null, val_nan, upper_nan, lower_nan,
  year_range, cause_name_length, location_name_length, measure_name_length,
  metric_name_length, age_name_length, sex_name_length))
"""

ROW_COUNTS_SQL = f"""
WITH good AS ({GOOD_ROWS_SQL}),
dims AS ({_DIMENSION_PAIRS_SQL.format(src="good")})
SELECT 'export' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM burden_rows
UNION ALL SELECT 'quarantine', CAST((SELECT count(*) FROM burden_rows) - (SELECT count(*) FROM good) AS BIGINT)
UNION ALL SELECT 'fact_disease_burden', CAST(count(*) AS BIGINT) FROM good
UNION ALL SELECT 'dim_' || w, CAST((SELECT count(*) FROM dims WHERE dimension = w) AS BIGINT)
FROM (VALUES ('cause'), ('location'), ('measure'), ('metric'), ('age'), ('sex')) AS t(w)
"""

DROP_OPTIONAL_COLUMNS_SQL = """
SELECT * EXCLUDE (population_group_id, population_group_name) FROM burden_rows
"""

EXACT_REPEAT_ROWS_SQL = """
SELECT source_file, cause_id, location_id, measure_id, metric_id, age_id, sex_id, year, val,
       count(*) AS n_copies
FROM burden_rows
GROUP BY ALL_COLUMNS_PLACEHOLDER
HAVING count(*) >= 2
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "population_group_id, population_group_name, measure_id, measure_name, location_id, "
    "location_name, sex_id, sex_name, age_id, age_name, cause_id, cause_name, metric_id, "
    "metric_name, year, val, upper, lower, source_file, exported_at",
)

INTERVAL_CONSISTENCY_SQL = f"""
SELECT measure_id, metric_id, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE lower > upper) AS BIGINT) AS n_inverted,
       CAST(count(*) FILTER (WHERE val < least(lower, upper) OR val > greatest(lower, upper)) AS BIGINT) AS n_outside
FROM ({GOOD_ROWS_SQL})
GROUP BY measure_id, metric_id
"""

EXPORT_FILE_SUMMARY_SQL = f"""
SELECT source_file, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce({GOOD_CONDITION_SQL}, false)) AS BIGINT) AS n_bad,
       count(DISTINCT location_id) AS n_locations,
       coalesce(bool_or(population_group_id IS NOT NULL), false) AS has_population_group
FROM burden_rows
GROUP BY source_file
"""

_GRAIN_SQL = "cause_id, location_id, measure_id, metric_id, age_id, sex_id, year"

CURRENT_ROWS_SQL = f"""
WITH good AS ({GOOD_ROWS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {_GRAIN_SQL}
    ORDER BY exported_at DESC, val DESC, upper DESC, lower DESC, source_file,
             cause_name, location_name, measure_name, metric_name, age_name, sex_name) AS rn
  FROM good
),
versions AS (
  SELECT {_GRAIN_SQL}, CAST(count(DISTINCT exported_at) AS INTEGER) AS n_versions
  FROM good GROUP BY {_GRAIN_SQL}
)
SELECT r.* EXCLUDE (rn), v.n_versions
FROM ranked r JOIN versions v USING ({_GRAIN_SQL})
WHERE rn = 1
"""

UPSERT_REVISED_ESTIMATES_SQL = f"""
SELECT cause_id, location_id, measure_id, metric_id, age_id, sex_id,
       CAST(year AS SMALLINT) AS year, val, upper, lower, exported_at, source_file, n_versions
FROM ({CURRENT_ROWS_SQL})
"""

REVISION_CHANGES_SQL = f"""
WITH good AS ({GOOD_ROWS_SQL}),
per_grain AS (
  SELECT {_GRAIN_SQL}, count(DISTINCT exported_at) AS n_times,
         min(exported_at) AS first_exported_at
  FROM good GROUP BY {_GRAIN_SQL}
),
firsts AS (
  SELECT g.{_GRAIN_SQL.replace(', ', ', g.')}, min(g.val) AS first_val
  FROM good g JOIN per_grain p USING ({_GRAIN_SQL})
  WHERE g.exported_at = p.first_exported_at
  GROUP BY g.{_GRAIN_SQL.replace(', ', ', g.')}
),
cur AS ({CURRENT_ROWS_SQL})
SELECT p.cause_id, p.location_id, p.measure_id, p.metric_id, p.age_id, p.sex_id,
       CAST(p.year AS INTEGER) AS year, f.first_val, c.val AS current_val,
       p.first_exported_at, c.exported_at AS current_exported_at,
       CASE WHEN f.first_val <> 0 THEN (c.val - f.first_val) / abs(f.first_val) END AS rel_change
FROM per_grain p JOIN firsts f USING ({_GRAIN_SQL}) JOIN cur c USING ({_GRAIN_SQL})
WHERE p.n_times >= 2
"""

_REMAINING_ROWS_SQL = CURRENT_ROWS_SQL.replace(
    "FROM burden_rows", "FROM (SELECT * FROM burden_rows WHERE source_file NOT IN (SELECT source_file FROM recalled))"
)

WITHDRAW_EXPORT_FILES_SQL = f"""
WITH recalled AS (SELECT DISTINCT source_file FROM burden_rows WHERE exported_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'),
remaining AS ({_REMAINING_ROWS_SQL})
SELECT {_GRAIN_SQL}, b.val AS withdrawn_val, b.source_file AS withdrawn_file,
       r.val AS restored_val, r.source_file AS restored_file, r.exported_at AS restored_exported_at
FROM ({CURRENT_ROWS_SQL}) b LEFT JOIN remaining r USING ({_GRAIN_SQL})
WHERE b.source_file IN (SELECT source_file FROM recalled)
"""
