"""The full refresh: page log -> landing -> bronze -> silver -> gold, and its
restartable variant.

Every layer is written with a staged replace (new folder swapped in after a
successful write), so a failed layer leaves the previous output of every
layer readable.  Landing is replaced run by run instead, and a marker file says
whether it is complete.  A layer counts as current when it is complete and newer
than its input.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import session as S
from hopline.operators.cleaning import SILVER_ROWS_SQL
from hopline.operators.paging import LANDING_RECORDS_SQL, RUN_KEY
from hopline.plans import landing, layers
from hopline.sources.files import write_parquet
from hopline.spec import API_FIELDS

log = logging.getLogger(__name__)

LAYERS = ("landing", "bronze", "silver", "gold")


@dataclass(frozen=True)
class LayerPaths:
    landing: str
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "LayerPaths":
        r = root.rstrip("/")
        return cls(f"{r}/landing", f"{r}/bronze", f"{r}/silver", f"{r}/gold")

    def of(self, layer: str) -> str:
        return getattr(self, layer)


LANDING_MARKER, UNFINISHED = "_LAYER_DONE", "unfinished"


class RefreshError(RuntimeError):
    """A layer failed; earlier layers are complete, later ones untouched."""

    def __init__(self, layer: str, cause: BaseException):
        self.layer = layer
        super().__init__(f"refresh stopped in layer {layer!r}: {cause}")


def bronze_from_landing(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Bronze rows: the records of each feed's latest landed run, page and
    position dropped.

    ``runs`` lists the runs of the current page log.  A feed of which none
    landed has no rows, whatever earlier refreshes left in landing, and neither
    has one whose latest run landed empty."""
    latest = runs.where("landed").groupBy("feed_id").agg(F.max("run_day").alias("run_day"))
    return records.join(latest, RUN_KEY, "left_semi").select(*RUN_KEY, *API_FIELDS)


def _landing_step(spark: SparkSession, land: Callable[[], DataFrame], paths: LayerPaths) -> None:
    # Each successful run replaces its own snapshot; failed runs are logged.
    # Until it is done, the marker of an earlier refresh must not vouch for it.
    marker = f"{paths.landing.rstrip('/')}/{LANDING_MARKER}"
    if S.path_exists(spark, marker):
        S.write_marker(spark, marker, UNFINISHED)
    land()
    S.write_marker(spark, marker, "landing")


def _bronze_step(spark: SparkSession, paths: LayerPaths) -> None:
    runs = spark.read.parquet(landing.runs_path(paths.landing))
    write_parquet(bronze_from_landing(landing.read_landing(spark, paths.landing), runs), paths.bronze)


def _silver_step(spark: SparkSession, paths: LayerPaths) -> None:
    layers.silver_job(spark, paths.bronze, paths.silver)


def _gold_step(spark: SparkSession, paths: LayerPaths) -> None:
    layers.gold_job(spark, paths.silver, paths.gold)


def _run_from(spark: SparkSession, land: Callable[[], DataFrame], paths: LayerPaths, first: str) -> None:
    steps = {
        "landing": lambda: _landing_step(spark, land, paths),
        "bronze": lambda: _bronze_step(spark, paths),
        "silver": lambda: _silver_step(spark, paths),
        "gold": lambda: _gold_step(spark, paths),
    }
    for layer in LAYERS[LAYERS.index(first):]:
        log.info("refresh: building %s", layer)
        try:
            steps[layer]()
        except landing.EmptyLandingError:
            raise
        except Exception as e:
            raise RefreshError(layer, e) from e


def _land_log(spark: SparkSession, pages_log: DataFrame, paths: LayerPaths) -> Callable[[], DataFrame]:
    return lambda: landing.landing_job(spark, pages_log, paths.landing, raise_on_failed_runs=False)


def full_refresh(spark: SparkSession, pages_log: DataFrame, paths: LayerPaths) -> DataFrame:
    """Rebuild all four layers in order and return gold as stored.  Raises on
    an empty landing before anything is replaced, and stops at the first
    failed layer, naming it."""
    _run_from(spark, _land_log(spark, pages_log, paths), paths, "landing")
    return layers.restore_partition_copy(layers.read_gold(spark, paths.gold))


def refresh_from_api(
    spark: SparkSession, runs: DataFrame, fetch: landing.Fetcher, paths: LayerPaths, **scan_options
) -> DataFrame:
    """``full_refresh`` from a live paged API: scan each of ``runs`` (feed_id,
    run_day, url_template, per_page), again after a wait when it fails, and
    rebuild all four layers.

    Runs that failed every try have no rows and are listed beside landing, in
    ``landing.runs_path``.  ``scan_options`` go to ``landing.land_from_api``."""

    def land() -> DataFrame:
        return landing.land_from_api(spark, runs, fetch, paths.landing, raise_on_failed_runs=False, **scan_options)

    _run_from(spark, land, paths, "landing")
    return layers.restore_partition_copy(layers.read_gold(spark, paths.gold))


def first_stale_layer(spark: SparkSession, paths: LayerPaths, input_time: int | None = None) -> str | None:
    """The first layer whose output is missing, incomplete or older than its
    input (``input_time``, in epoch milliseconds, for the page log itself);
    None when every layer is current."""
    prev = input_time
    for layer in LAYERS:
        marker = f"{paths.of(layer).rstrip('/')}/{LANDING_MARKER if layer == 'landing' else '_SUCCESS'}"
        t = S.modification_time(spark, marker)
        if t is None or layer == "landing" and S.read_text(spark, marker) == UNFINISHED or (prev is not None and t < prev):
            return layer
        prev = t
    return None


def resume_refresh(
    spark: SparkSession, pages_log: DataFrame, paths: LayerPaths, input_time: int | None = None
) -> DataFrame:
    """Restart a stopped refresh from its first missing or stale layer,
    reusing the complete layers before it; gives the same gold as a full
    refresh, however often it is repeated.  Layer folders only ever appear
    complete (staged writes), so a layer stopped part-way is simply missing
    and is rebuilt; its staging leftovers are never read."""
    first = first_stale_layer(spark, paths, input_time)
    if first is not None:
        _run_from(spark, _land_log(spark, pages_log, paths), paths, first)
    return layers.restore_partition_copy(layers.read_gold(spark, paths.gold))


# ---- SQL statement of the same result (DuckDB), used as a test oracle -------

FULL_REFRESH_SQL = (
    "SELECT country, state_province, city, brewery_type, count(*) AS total_breweries FROM ("
    + SILVER_ROWS_SQL.replace(
        "FROM brewery_records",
        f"""FROM (WITH l AS ({LANDING_RECORDS_SQL}),
        latest AS (SELECT feed_id, max(run_day) AS run_day FROM l GROUP BY feed_id)
        SELECT l.* FROM l JOIN latest USING (feed_id, run_day))""",
    )
    + ") GROUP BY ALL"
)
