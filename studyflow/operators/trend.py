"""Studies, durations and participants per phase, brought up to date by every load.

A *cell* counts the studies of one phase and one duration.  A load turns the studies that it changes into signed
differences, one away from the cell of the version before and one towards that of the new version, and adds them to
the cells that the load before it left.  Exact medians follow from the cells, so no load reads the studies that it
leaves alone.  The number of cells depends on how many phases and durations exist, not on how many studies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyflow.operators.sequence import running_position

MEASURED = ["phase", "duration_days", "enrollment"]

CELL_SCHEMA = "phase string, duration_days int, trials bigint, enrolled bigint, participants bigint"

# Calls whose figures one task works out together.
BLOCK = 64

FIGURE_SCHEMA = (
    "run_id bigint, phase string, trials bigint, with_known_duration bigint, median_days double, "
    "total_participants bigint, load_id string"
)


def _cells(rows: DataFrame, keys: list[str], sign: Column) -> DataFrame:
    """Signed sums over rows of ``MEASURED``; ``enrolled`` counts those with a number of participants."""
    return rows.groupBy(*keys, "phase", "duration_days").agg(
        F.sum(sign).cast("bigint").alias("trials"),
        F.coalesce(F.sum(F.when(F.col("enrollment").isNotNull(), sign)), F.lit(0)).cast("bigint").alias("enrolled"),
        F.coalesce(F.sum(sign * F.col("enrollment")), F.lit(0)).cast("bigint").alias("participants"))


def study_cells(studies: DataFrame) -> DataFrame:
    """The cells of a whole studies table."""
    return _cells(studies, [], F.lit(1))


def cell_changes(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """What each call of a load adds to and takes from the cells.

    ``versions`` holds the last version of each study in each call that brought it: nct_id, call (from 1) and
    ``MEASURED``.  ``stored`` holds the studies as they were before the load.
    """
    reloaded = stored.join(versions.select("nct_id").distinct(), "nct_id", "left_semi")
    history = reloaded.select("nct_id", F.lit(0).alias("call"), *MEASURED).unionByName(versions.select("nct_id", "call", *MEASURED))
    before = F.lag(F.struct(F.lit(-1).alias("sign"), *MEASURED)).over(Window.partitionBy("nct_id").orderBy("call"))
    signed = history.select("call", F.struct(F.lit(1).alias("sign"), *MEASURED).alias("now"), before.alias("before")).where("call > 0")
    rows = signed.select("call", F.inline(F.array_compact(F.array("now", "before"))))
    return _cells(rows, ["call"], F.col("sign"))


def running_cells(before: DataFrame, changes: DataFrame, calls: int) -> DataFrame:
    """Every state of each cell with the calls, ``call`` to ``last``, after which it held; call 0 is before the load."""
    steps = before.withColumn("call", F.lit(0)).unionByName(changes)
    order = Window.partitionBy("phase", "duration_days").orderBy("call")
    return steps.select(
        "phase", "duration_days", "call", (F.coalesce(F.lead("call").over(order), F.lit(calls + 1)) - 1).alias("last"),
        *[F.sum(c).over(order).alias(c) for c in ("trials", "enrolled", "participants")]).where("trials > 0")


def cells_after(running: DataFrame, calls: int) -> DataFrame:
    """The cells that a load of ``calls`` calls leaves."""
    return running.where(F.col("last") == calls).select("phase", "duration_days", "trials", "enrolled", "participants")


def phase_figures(running: DataFrame) -> DataFrame:
    """Figures per call and phase; a median without durations or a total without enrollments is null.

    A task takes one phase over a block of calls: the cells as the block found them, and their changes within it.  So
    cells are not repeated for each call, and no task holds more than the cells of a phase and one block of changes.
    """
    # Defined in here, the function travels whole, so executors need no copy of this library.
    def block_figures(key: tuple, states: pd.DataFrame) -> pd.DataFrame:
        """Figures of one phase after each call of one block, from the states of its cells that held within the block."""
        phase, block = key
        start = block * BLOCK
        begins = np.maximum(states["call"].to_numpy() - start, 0)
        ends = np.minimum(states["last"].to_numpy() - start + 1, BLOCK)

        def totals(values: np.ndarray) -> np.ndarray:
            steps = np.zeros(BLOCK + 1, "int64")
            np.add.at(steps, begins, values)
            np.subtract.at(steps, ends, values)
            return steps.cumsum()[:BLOCK]

        trials = states["trials"].to_numpy()
        known = states["duration_days"].notna().to_numpy()
        figures = pd.DataFrame({
            "call": start + np.arange(BLOCK), "phase": phase, "trials": totals(trials), "with_known_duration": totals(trials * known),
            "median_days": np.nan, "total_participants": pd.array(totals(states["participants"].to_numpy()), "Int64")})
        figures.loc[totals(states["enrolled"].to_numpy()) == 0, "total_participants"] = pd.NA

        days, cell = np.unique(states["duration_days"].to_numpy()[known], return_inverse=True)
        begins, ends, trials = begins[known], ends[known], trials[known]
        held = np.zeros(len(days), "int64")
        for i, n in enumerate(figures["with_known_duration"]):
            np.add.at(held, cell[begins == i], trials[begins == i])
            np.subtract.at(held, cell[ends == i], trials[ends == i])
            if n:
                low, high = np.searchsorted(held.cumsum(), [(n + 1) // 2, n // 2 + 1])
                figures.loc[i, "median_days"] = (days[low] + days[high]) / 2
        return figures[figures["trials"] > 0]

    first = F.greatest("call", F.lit(1))
    blocks = F.sequence((first / BLOCK).cast("int"), (F.col("last") / BLOCK).cast("int"))
    states = running.where(F.col("last") >= first).select(
        "phase", F.explode(blocks).alias("block"), first.alias("call"), "last", "duration_days", "trials", "enrolled", "participants")
    return states.groupBy("phase", "block").applyInPandas(
        block_figures, "call int, phase string, trials bigint, with_known_duration bigint, median_days double, total_participants bigint")


def figures_by_run(runs: DataFrame, loaded: DataFrame, figures: DataFrame) -> DataFrame:
    """Figures after every run; a run that brought nothing to load repeats those of the loaded run before it.

    ``runs`` has run_id and requested_at, which order the runs.  ``loaded`` has the run_id of those that were
    loaded.  Runs before the first loaded one have no rows.
    """
    marked = runs.join(loaded.select("run_id", F.lit(1).alias("loaded")).distinct(), "run_id", "left").fillna(0, ["loaded"])
    placed = running_position(marked, [], ["requested_at", "run_id"], weight=F.col("loaded")).select(
        "run_id", "loaded", (F.col("before") + F.col("loaded")).alias("place"))
    latest = placed.where("loaded = 1").select("place", F.col("run_id").alias("figures_of"))
    held = figures.drop("load_id").withColumnRenamed("run_id", "figures_of")
    return placed.join(latest, "place").join(held, "figures_of").drop("figures_of", "place", "loaded")
