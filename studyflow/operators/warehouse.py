"""Normalized warehouse: Parquet tables in parts, with upsert semantics.

Every table is split into parts by a hash of its key: ``nct_id`` for studies and all that belongs to them, the
name for dimensions.  A load rewrites only the parts that its rows fall into; a snapshot is a list that says, for
each table and part, which load wrote it last.  So loading one run costs what the run and its parts hold, not
what the warehouse holds.

* studies: the batch's last accepted version of each study replaces the
  stored row whole (nulls included); other stored rows stay.
* dimensions (conditions, sponsors, countries): every accepted version
  contributes names; names never disappear.  Ids are ``xxhash64(name)``, so a
  name keeps its id in every load without a lookup.
* child and link tables: a reloaded study's rows are replaced by those of its
  new version, even when the new version has none.

What a load wrote is audited (:func:`constraint_audit`) and becomes visible only when the new list is published
as one small file, so an interrupted load leaves the previous snapshot in place and re-running it is safe.
Issues and the runs of a load go to append-only logs, one folder per load, counted only for published loads.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.functions.codes import NCT_ID_PATTERN
from studyflow.operators import trend
from studyflow.operators.sequence import running_position
from studyflow.workspace import list_names, path_exists, read_marker, remove_own_folder, write_marker

SOURCE_LABEL = "pipeline"

# Warehouse tables written at the same time by one load.
PARALLEL_WRITES = 4

TABLE_SCHEMAS: dict[str, str] = {
    "studies": (
        "nct_id string, brief_title string, official_title string, study_type string, "
        "overall_status string, phase string, enrollment int, enrollment_type string, "
        "start_date date, primary_completion_date date, completion_date date, duration_days int, "
        "why_stopped string, has_results boolean, source string, first_loaded_at timestamp, "
        "last_updated_at timestamp, first_loaded_run bigint, last_updated_run bigint, versions bigint"
    ),
    # Accepted versions of each study by run; a run that is processed again replaces its own.
    "study_runs": "nct_id string, run_id bigint, versions bigint",
    "conditions": "condition_id bigint, name string",
    "study_conditions": "nct_id string, condition_id bigint",
    "sponsors": "sponsor_id bigint, name string, agency_class string",
    "study_sponsors": "nct_id string, sponsor_id bigint, role string",
    "countries": "country_id bigint, name string",
    "study_locations": (
        "location_id bigint, nct_id string, position int, facility string, city string, "
        "state string, country_id bigint"
    ),
    "interventions": (
        "intervention_id bigint, nct_id string, position int, intervention_type string, "
        "name string, description string"
    ),
    "outcomes": (
        "outcome_id bigint, nct_id string, position int, outcome_type string, measure string, "
        "time_frame string"
    ),
    "eligibility": (
        "nct_id string, sex string, min_age_years decimal(5,2), max_age_years decimal(5,2), "
        "healthy_volunteers boolean"
    ),
}

CHILD_TABLES = (
    "study_conditions", "study_sponsors", "study_locations", "interventions", "outcomes", "eligibility",
)

ISSUE_LOG_SCHEMA = (
    "issue_id string, run_id bigint, nct_id string, field_name string, issue_type string, "
    "raw_value string, action string, detected_at timestamp, load_id string"
)

# Runs that loads applied as calls of their own, with what the ledger is to say about them.
RUN_LOG_SCHEMA = "run_id bigint, requested_at timestamp_ntz, records_rejected int, load_id string"

DIMENSIONS = {"conditions": "condition_id", "sponsors": "sponsor_id", "countries": "country_id"}

# Parts of each table of a new warehouse.  A part should hold some 100 MB of the largest table.
PARTS = 16

# Order of arrival of staged rows: run order, then position within the run.
ARRIVAL = ["requested_at", "run_id", "seq"]


def dim_id(name: Column) -> Column:
    """Dimension id of a name; null names get no id."""
    return F.when(name.isNotNull(), F.xxhash64(name))


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


@dataclass(frozen=True)
class Snapshot:
    """One state of the warehouse: for each table, the load that wrote each of its parts."""

    root: str
    parts: int
    tables: dict[str, dict[int, str]]

    def table(self, spark: SparkSession, name: str, parts: set[int] | None = None) -> DataFrame:
        """A whole table, or some of its parts."""
        held = self.tables.get(name, {})
        paths = [f"{self.root}/tables/{name}/{load}/part={part}" for part, load in held.items() if parts is None or part in parts]
        if not paths:
            return spark.createDataFrame([], TABLE_SCHEMAS[name])
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)

    def text(self) -> str:
        return json.dumps({"parts": self.parts, "tables": self.tables})


@dataclass(frozen=True)
class Warehouse:
    """A warehouse folder: ``tables/<name>/<load>/part=<n>``, ``_published`` snapshots, ``issues`` and ``runs``."""

    root: str
    parts: int = PARTS

    def _published(self, spark: SparkSession) -> list[str]:
        return sorted(n for n in list_names(spark, f"{self.root}/_published") if not n.startswith("."))

    def published_loads(self, spark: SparkSession) -> list[str]:
        return [n.split("-", 1)[1] for n in self._published(spark)]

    def snapshot(self, spark: SparkSession) -> Snapshot:
        """The latest published state; without tables before any load."""
        names = self._published(spark)
        if not names:
            return Snapshot(self.root, self.parts, {})
        held = json.loads(read_marker(spark, f"{self.root}/_published/{names[-1]}"))
        tables = {name: {int(part): load for part, load in parts.items()} for name, parts in held["tables"].items()}
        return Snapshot(self.root, held["parts"], tables)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return self.snapshot(spark).table(spark, name)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        snapshot = self.snapshot(spark)
        return {name: snapshot.table(spark, name) for name in TABLE_SCHEMAS}

    def _log(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        loads = self.published_loads(spark)
        path = f"{self.root}/{name}"
        if not loads or not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).where(F.col("load_id").isin(loads))

    def issue_log(self, spark: SparkSession) -> DataFrame:
        """All issues of published loads."""
        return self._log(spark, "issues", ISSUE_LOG_SCHEMA)

    def run_log(self, spark: SparkSession) -> DataFrame:
        """The runs that published loads applied as calls of their own."""
        return self._log(spark, "runs", RUN_LOG_SCHEMA)

    def phase_figures(self, spark: SparkSession) -> DataFrame:
        """Studies, durations and participants per phase, as each run of published loads left them."""
        return self._log(spark, "figures", trend.FIGURE_SCHEMA)

    def cells(self, spark: SparkSession) -> DataFrame:
        """The latest load's counts of studies by phase and duration."""
        path = f"{self.root}/cells/{self.current_version(spark)}"
        if path_exists(spark, path):
            return spark.read.schema(trend.CELL_SCHEMA).parquet(path)
        return trend.study_cells(self.table(spark, "studies"))

    def current_version(self, spark: SparkSession) -> str | None:
        loads = self.published_loads(spark)
        return loads[-1] if loads else None

    def publish(self, spark: SparkSession, version: str, snapshot: Snapshot | None = None) -> None:
        """Make a load visible; one whose tables are not in parts needs no snapshot."""
        seq = len(self._published(spark)) + 1
        write_marker(spark, f"{self.root}/_published/{seq:012d}-{version}", (snapshot or Snapshot(self.root, self.parts, {})).text())


# ------------------------------------------------------------ winners


def study_versions(accepted: DataFrame, per_run: bool, call_run: int | None, kept: str = "study") -> DataFrame:
    """One row per study: ``kept`` of its winning (last accepted) version, and the load audit.

    A single aggregation keyed by nct_id: ``max_by`` over the arrival order
    picks the winner, so a study that arrives in a third of all rows is
    reduced map-side before the shuffle instead of landing whole in one task.
    It sorts what it keeps, so a load keeps row numbers and fetches the studies by them.
    """
    order = F.struct(*ARRIVAL)
    run_order = F.struct("requested_at", "run_id")
    agg = accepted.groupBy("nct_id").agg(
        F.max_by(kept, order).alias(kept),
        F.min_by("run_id", run_order).alias("first_run"),
        F.max_by("run_id", run_order).alias("last_run"),
    )
    if not per_run:
        agg = agg.withColumn("first_run", F.lit(call_run).cast("bigint")).withColumn(
            "last_run", F.lit(call_run).cast("bigint"))
    return agg


def rows_numbered(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``row`` number is in ``chosen``.

    The numbers travel as bitmaps, one bit for each row of ``df``, so wide rows are neither shuffled nor sorted.
    """
    bits = chosen.groupBy(F.bitmap_bucket_number("row").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("_bits"))
    at = F.bitmap_bit_position("row").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, at.bitwiseAND(F.lit(7))) == 1
    marked = df.join(F.broadcast(bits), F.bitmap_bucket_number("row") == F.col("_bucket"))
    return marked.where(is_set).select(*df.columns)


def _flat_studies(winners: DataFrame) -> DataFrame:
    """Winners without their lists, which the studies table does not hold."""
    return winners.withColumn("study", F.col("study").dropFields("conditions", "sponsors", "interventions", "locations", "outcomes"))


def _study_rows(winners: DataFrame, now: Column) -> DataFrame:
    s = F.col("study")
    return winners.select(
        "nct_id",
        *[s[c].alias(c) for c in (
            "brief_title", "official_title", "study_type", "overall_status", "phase", "enrollment",
            "enrollment_type", "start_date", "primary_completion_date", "completion_date")],
        F.datediff(s["completion_date"], s["start_date"]).alias("duration_days"),
        s["why_stopped"].alias("why_stopped"),
        s["has_results"].alias("has_results"),
        F.lit(SOURCE_LABEL).alias("source"),
        now.alias("first_loaded_at"),
        now.alias("last_updated_at"),
        F.col("first_run").alias("first_loaded_run"),
        F.col("last_run").alias("last_updated_run"),
        "versions",
    )


def upsert_studies(stored: DataFrame, winners: DataFrame, now: Column) -> DataFrame:
    """Winners replace stored rows whole; the audit of the first load is kept."""
    new = _study_rows(winners, now)
    old = stored.select(
        "nct_id",
        F.col("first_loaded_at").alias("_fla"),
        F.col("first_loaded_run").alias("_flr"),
    )
    merged = new.join(old, "nct_id", "left").select(
        *[c for c in new.columns if c not in ("first_loaded_at", "first_loaded_run")],
        F.coalesce("_fla", "first_loaded_at").alias("first_loaded_at"),
        F.coalesce("_flr", "first_loaded_run").alias("first_loaded_run"),
    )
    kept = stored.join(winners.select("nct_id"), "nct_id", "left_anti")
    return kept.unionByName(merged.select(*stored.columns))


# ------------------------------------------------------------ dimensions


def condition_names(accepted: DataFrame) -> DataFrame:
    return accepted.select(F.explode("study.conditions").alias("name")).distinct()


def country_names(accepted: DataFrame) -> DataFrame:
    return (
        accepted.select(F.explode("study.locations.country").alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )


def grow_dimension(stored: DataFrame, names: DataFrame, id_col: str) -> DataFrame:
    """Stored rows plus names not yet present, each with its hash id."""
    fresh = names.join(stored.select("name"), "name", "left_anti")
    return stored.unionByName(fresh.select(dim_id(F.col("name")).alias(id_col), "name"))


def sponsor_classes(accepted: DataFrame, per_run: bool) -> DataFrame:
    """Agency class per sponsor name brought by one load.

    One call writes the class of a name's first occurrence, even when null.
    Processed run by run, each run's first occurrence is offered and the
    first non-null one in run order sticks.
    """
    occ = accepted.select(
        "requested_at", "run_id", "seq", F.posexplode("study.sponsors").alias("pos", "s")
    ).select("requested_at", "run_id", "seq", "pos", F.col("s.name").alias("name"),
             F.col("s.agency_class").alias("agency_class"))
    if not per_run:
        return occ.groupBy("name").agg(
            F.min_by("agency_class", F.struct("requested_at", "run_id", "seq", "pos")).alias("agency_class")
        )
    per = occ.groupBy("name", "requested_at", "run_id").agg(
        F.min_by("agency_class", F.struct("seq", "pos")).alias("agency_class")
    )
    return per.groupBy("name").agg(
        F.min_by("agency_class", F.when(F.col("agency_class").isNotNull(),
                                        F.struct("requested_at", "run_id"))).alias("agency_class")
    )


def grow_sponsors(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """New names are added with their offered class; a stored null class takes the offered one."""
    joined = stored.alias("o").join(offered.alias("n"), "name", "full_outer")
    return joined.select(
        F.coalesce(F.col("o.sponsor_id"), dim_id(F.col("name"))).alias("sponsor_id"),
        "name",
        F.coalesce(F.col("o.agency_class"), F.col("n.agency_class")).alias("agency_class"),
    )


# ------------------------------------------------------------ children


def child_rows(winners: DataFrame) -> dict[str, DataFrame]:
    """The six child and link tables of the winning versions."""
    w = winners.select("nct_id", "study")
    conditions = w.select("nct_id", F.explode("study.conditions").alias("name")).distinct()
    sponsors = w.select("nct_id", F.inline("study.sponsors")).select(
        "nct_id", dim_id(F.col("name")).alias("sponsor_id"), "role").distinct()
    locations = w.select("nct_id", F.posexplode("study.locations").alias("position", "l")).select(
        F.xxhash64("nct_id", "position").alias("location_id"), "nct_id", F.col("position").cast("int"),
        "l.facility", "l.city", "l.state",
        F.when(F.col("l.country") != "", dim_id(F.col("l.country"))).alias("country_id"),
    )
    interventions = w.select("nct_id", F.posexplode("study.interventions").alias("position", "i")).select(
        F.xxhash64("nct_id", "position").alias("intervention_id"), "nct_id", F.col("position").cast("int"),
        "i.intervention_type", "i.name", "i.description",
    )
    outcomes = w.select("nct_id", F.posexplode("study.outcomes").alias("position", "o")).select(
        F.xxhash64("nct_id", "position").alias("outcome_id"), "nct_id", F.col("position").cast("int"),
        "o.outcome_type", "o.measure", "o.time_frame",
    )
    eligibility = w.where(F.col("study.eligibility").isNotNull()).select("nct_id", "study.eligibility.*")
    return {
        "study_conditions": conditions.select("nct_id", dim_id(F.col("name")).alias("condition_id")),
        "study_sponsors": sponsors,
        "study_locations": locations,
        "interventions": interventions,
        "outcomes": outcomes,
        "eligibility": eligibility,
    }


def replace_children(stored: DataFrame, new: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Drop every stored row of a reloaded study, then add the new version's rows."""
    kept = stored.join(reloaded, "nct_id", "left_anti")
    return kept.unionByName(new.select(*stored.columns))


# ------------------------------------------------------------ audit


def _dupes(df: DataFrame, keys: list[str]) -> Column:
    """Rows beyond the first per key, as a one-row frame column."""
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))


def constraint_audit(spark: SparkSession, t: dict[str, DataFrame]) -> DataFrame:
    """Violations per warehouse integrity rule; every rule listed, zero when clean.

    A null passes a check rule.  Unique rules count the rows beyond the
    first per key.  Orphans are child or link rows whose study, condition,
    sponsor or country has no parent row.
    """
    def count_if(df: DataFrame, **rules: Column) -> DataFrame:
        """Rows that break each rule, in one pass over the table."""
        counts = df.agg(*[F.count_if(F.coalesce(broken, F.lit(False))).alias(rule) for rule, broken in rules.items()])
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in rules])))

    def dupes(df: DataFrame, rule: str, keys: list[str]) -> DataFrame:
        return _dupes(df, keys).select(F.lit(rule).alias("rule"), F.col("v").cast("bigint").alias("violations"))

    s = t["studies"]
    dims = (
        t["conditions"].select(F.lit("c").alias("d"), F.col("condition_id").alias("id"))
        .unionByName(t["sponsors"].select(F.lit("s").alias("d"), F.col("sponsor_id").alias("id")))
        .unionByName(t["countries"].select(F.lit("k").alias("d"), F.col("country_id").alias("id")))
    )

    def orphans(ids: DataFrame, parents: DataFrame) -> DataFrame:
        """Rows whose id has no parent; rows are counted by id first, so few of them meet the parents."""
        parent_ids = parents.toDF("id")
        return ids.toDF("id").groupBy("id").count().join(parent_ids, "id", "left_anti").agg(F.sum("count").alias("v"))

    children = reduce(DataFrame.unionByName, [t[c].select("nct_id") for c in CHILD_TABLES])
    countries = t["study_locations"].where(F.col("country_id").isNotNull())
    orphan_count = reduce(DataFrame.unionByName, [
        orphans(children, s.select("nct_id")),
        orphans(t["study_conditions"].select("condition_id"), t["conditions"].select("condition_id")),
        orphans(t["study_sponsors"].select("sponsor_id"), t["sponsors"].select("sponsor_id")),
        orphans(countries.select("country_id"), t["countries"].select("country_id")),
    ])

    parts = [
        count_if(
            s,
            studies_nct_id_format=~F.col("nct_id").rlike(NCT_ID_PATTERN),
            studies_title_not_null=F.col("brief_title").isNull(),
            studies_enrollment_nonnegative=F.col("enrollment") < 0,
            studies_enrollment_type=~F.col("enrollment_type").isin("ACTUAL", "ESTIMATED"),
            studies_date_order=F.col("completion_date") < F.col("start_date"),
        ),
        dupes(s, "studies_nct_id_unique", ["nct_id"]),
        dupes(t["conditions"], "conditions_name_unique", ["name"]),
        dupes(t["sponsors"], "sponsors_name_unique", ["name"]),
        dupes(t["countries"], "countries_name_unique", ["name"]),
        dupes(dims, "dimension_id_unique", ["d", "id"]),
        dupes(t["study_conditions"], "study_conditions_unique", ["nct_id", "condition_id"]),
        dupes(t["study_sponsors"], "study_sponsors_unique", ["nct_id", "sponsor_id", "role"]),
        count_if(t["study_sponsors"], study_sponsors_role=~F.col("role").isin("LEAD", "COLLABORATOR")),
        count_if(
            t["outcomes"],
            outcomes_type=~F.col("outcome_type").isin("PRIMARY", "SECONDARY", "OTHER"),
            outcomes_measure_not_null=F.col("measure").isNull(),
        ),
        count_if(t["interventions"], interventions_name_not_null=F.col("name").isNull()),
        dupes(t["eligibility"], "eligibility_unique", ["nct_id"]),
        count_if(
            t["eligibility"],
            eligibility_sex=~F.col("sex").isin("ALL", "MALE", "FEMALE"),
            eligibility_ages_nonnegative=(F.col("min_age_years") < 0) | (F.col("max_age_years") < 0),
        ),
        orphan_count.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit("child_orphans").alias("rule"), "violations"),
    ]
    return reduce(DataFrame.unionByName, parts)


class AuditFailed(RuntimeError):
    """A new snapshot broke an integrity rule and was not published."""


# ------------------------------------------------------------ load


def write_trend(warehouse: Warehouse, version: str, stored: DataFrame, accepted: DataFrame, runs: DataFrame | None) -> None:
    """Store the counts by phase and duration that a load leaves and, if ``runs`` lists its runs, the figures after each.

    ``stored`` holds the studies that the load replaces, as they were.
    """
    spark = accepted.sparkSession
    path = f"{warehouse.root}/cells/{version}"
    study = F.col("study")
    measured = F.struct(study["phase"].alias("phase"), F.datediff(study["completion_date"], study["start_date"]).alias("duration_days"),
                        study["enrollment"].alias("enrollment"))
    if runs is None:
        calls, numbered = 1, accepted.withColumn("call", F.lit(1))
    else:
        order = running_position(runs.select("run_id", "requested_at"), [], ["requested_at", "run_id"]).select(
            "run_id", F.col("index").cast("int").alias("call"))
        calls, numbered = order.count(), accepted.join(order, "run_id")
    versions = numbered.groupBy("nct_id", "call").agg(F.max_by(measured, F.struct(*ARRIVAL)).alias("m")).select("nct_id", "call", "m.*")
    running = trend.running_cells(warehouse.cells(spark), trend.cell_changes(stored, versions), calls)
    running.write.parquet(f"{path}-steps")
    running = spark.read.schema(running.schema).parquet(f"{path}-steps")
    trend.cells_after(running, calls).coalesce(1).write.parquet(path)
    if runs is not None:
        figures = trend.phase_figures(running).join(order, "call").drop("call")
        figures.withColumn("load_id", F.lit(version)).write.mode("append").partitionBy("load_id").parquet(f"{warehouse.root}/figures")
    remove_own_folder(spark, f"{path}-steps")


def changed_names(snapshot: Snapshot, accepted: DataFrame, per_run: bool) -> DataFrame:
    """Names that a load adds to a dimension, and sponsors whose missing class it fills.

    Columns: ``dimension``, ``name``, ``agency_class`` and ``part``.
    """
    spark = accepted.sparkSession

    def rows(dimension: str, names: DataFrame) -> DataFrame:
        agency_class = "agency_class" if dimension == "sponsors" else F.lit(None).cast("string").alias("agency_class")
        return names.select(F.lit(dimension).alias("dimension"), "name", agency_class)

    offers = {"conditions": condition_names(accepted), "sponsors": sponsor_classes(accepted, per_run), "countries": country_names(accepted)}
    offered = held = None
    for dimension, names in offers.items():
        new, old = rows(dimension, names), rows(dimension, snapshot.table(spark, dimension))
        offered = new if offered is None else offered.unionByName(new)
        held = old if held is None else held.unionByName(old)
    held = held.withColumnRenamed("agency_class", "held_class").withColumn("known", F.lit(True))
    filled = F.col("held_class").isNull() & F.col("agency_class").isNotNull()
    changed = offered.join(held, ["dimension", "name"], "left").where(F.col("known").isNull() | filled)
    return changed.select("dimension", "name", "agency_class", part_of("name", snapshot.parts).alias("part"))


def load(
    spark: SparkSession,
    transformed: DataFrame,
    warehouse: Warehouse,
    per_run: bool = False,
    call_run: int | None = None,
    runs: DataFrame | None = None,
) -> dict:
    """Upsert one batch of transformed staged rows and publish the new snapshot.

    ``transformed`` has run_id, seq, requested_at, accepted, nct_id, study,
    issues.  With ``per_run`` the batch is applied as one call per run in run
    order (issues carry their run's id, sponsor classes fill run by run);
    otherwise as a single call whose issues carry ``call_run``.  ``runs``
    (run_id, requested_at) lists the runs that the batch stands for, those without
    rows included; they are logged with their number of rejected rows.
    Returns ``version`` and the ``loaded`` (accepted rows),
    ``rejected`` and ``issues`` counts.
    """
    version = uuid.uuid4().hex
    scratch = f"{warehouse.root}/scratch/{version}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{scratch}/{name}", compression="zstd")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    t = written(transformed.withColumn("row", F.monotonically_increasing_id()), "transformed")
    now = F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    snapshot = warehouse.snapshot(spark)

    accepted = t.where("accepted").select("run_id", "seq", "requested_at", "nct_id", "study", "row")
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        names = pool.submit(written, changed_names(snapshot, accepted, per_run), "names")
        chosen = written(study_versions(accepted, per_run, call_run, kept="row"), "chosen")
        winners = written(rows_numbered(accepted.select("nct_id", "study", "row"), chosen).drop("row"), "winners")
        names = names.result()

    # The parts that this load rewrites: a few numbers for each table.
    touched = {name: set() for name in DIMENSIONS}
    for r in names.select("dimension", "part").distinct().collect():
        touched[r.dimension].add(r.part)
    studies = {r.part for r in chosen.select(part_of("nct_id", snapshot.parts).alias("part")).distinct().collect()}
    touched |= {name: studies for name in TABLE_SCHEMAS if name not in DIMENSIONS}
    prev = {name: snapshot.table(spark, name, parts) for name, parts in touched.items()}

    counted = accepted.groupBy("nct_id", "run_id").agg(F.count("*").alias("versions"))
    study_runs = prev["study_runs"].join(counted, ["nct_id", "run_id"], "left_anti").unionByName(counted)
    versions = study_runs.groupBy("nct_id").agg(F.sum("versions").alias("versions"))
    new: dict[str, DataFrame] = {
        "studies": upsert_studies(prev["studies"], _flat_studies(winners).join(chosen.drop("row"), "nct_id").join(versions, "nct_id"), now),
        "study_runs": study_runs,
        "sponsors": grow_sponsors(prev["sponsors"], names.where("dimension = 'sponsors'")),
    }
    for name in ("conditions", "countries"):
        new[name] = grow_dimension(prev[name], names.where(F.col("dimension") == name), DIMENSIONS[name])
    reloaded = chosen.select("nct_id")
    for name, rows in child_rows(winners).items():
        new[name] = replace_children(prev[name], rows, reloaded)

    def write(name: str) -> dict[int, str]:
        """Write the touched parts of a table; return the load that holds each of its parts now."""
        kept = {part: load for part, load in snapshot.tables.get(name, {}).items() if part not in touched[name]}
        if not touched[name]:
            return kept
        folder = f"{warehouse.root}/tables/{name}/{version}"
        rows = new[name].withColumn("part", part_of("name" if name in DIMENSIONS else "nct_id", snapshot.parts))
        rows.hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(folder)
        there = [n.removeprefix("part=") for n in list_names(spark, folder) if n.startswith("part=")]
        return kept | {int(part): version for part in there}

    # The tables are independent jobs; submitting them together keeps
    # executors busy while small dimension tables finish.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        figures = pool.submit(write_trend, warehouse, version, prev["studies"], accepted, runs)
        after = Snapshot(warehouse.root, snapshot.parts, dict(zip(new, pool.map(write, new), strict=True)))
        figures.result()

    issues = t.select(
        "run_id", "seq", F.posexplode("issues").alias("pos", "i")
    ).select(
        F.concat_ws(":", F.lit(version), F.col("run_id").cast("string"), F.col("seq").cast("string"),
                    F.col("pos").cast("string")).alias("issue_id"),
        (F.col("run_id") if per_run else F.lit(call_run)).cast("bigint").alias("run_id"),
        "i.nct_id", "i.field_name", "i.issue_type", "i.raw_value", "i.action",
        now.alias("detected_at"),
    )
    issues.withColumn("load_id", F.lit(version)).write.mode("append").partitionBy("load_id").parquet(
        f"{warehouse.root}/issues")
    if runs is not None:
        rejected = t.groupBy("run_id").agg(F.count_if(~F.col("accepted")).cast("int").alias("records_rejected"))
        logged = runs.join(rejected, "run_id", "left").select(
            "run_id", "requested_at", F.coalesce("records_rejected", F.lit(0)).alias("records_rejected"), F.lit(version).alias("load_id"))
        logged.write.mode("append").partitionBy("load_id").parquet(f"{warehouse.root}/runs")

    # A study and its children share a part, so the parts just written are all that the load can have broken.
    # Dimensions are checked whole: links may point anywhere, and ids must differ between parts.
    checked = {name: after.table(spark, name, None if name in DIMENSIONS else studies) for name in TABLE_SCHEMAS}
    audit = constraint_audit(spark, checked).where(F.col("violations") > 0).collect()
    if audit:
        raise AuditFailed("snapshot %s not published: %s" % (
            version, ", ".join(f"{r.rule}={r.violations}" for r in audit)))
    warehouse.publish(spark, version, after)

    counts = t.agg(
        F.count_if("accepted").alias("loaded"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.coalesce(F.sum(F.size("issues")), F.lit(0)).alias("issues"),
    ).first()
    result = {"version": version, "loaded": int(counts.loaded), "rejected": int(counts.rejected),
              "issues": int(counts.issues)}
    remove_own_folder(spark, scratch)
    return result
