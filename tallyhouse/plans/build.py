"""Build models in dependency order, each from the materialized tables of its upstream models."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum, auto

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.defaults import AS_OF
from tallyhouse.operators.frames import literal_frame
from tallyhouse.plans.models import PARTITION_DATE_COLUMNS, MODELS, BuildInput, Model
from tallyhouse.plans.selection import get_dependency_depth, select
from tallyhouse.quality.data_tests import (
    DataTest,
    count_failures,
    null_count_aggregates,
)
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.plan_sheet import read_plan_csv
from tallyhouse.sources.schemas import BronzeTable
from tallyhouse.storage.published import PublishedTable
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class DataTestMode(StrEnum):
    """How a build handles data tests."""

    BLOCK = auto()  # A failing test blocks all downstream models.
    REPORT = auto()  # Failures are reported and the build continues.
    OFF = auto()


class ModelStatus(StrEnum):
    """A model's build status. Its table was written if the status is ``ok`` or ``test_failed``."""

    OK = auto()
    TEST_FAILED = auto()
    ERROR = auto()
    SKIPPED = auto()


@dataclass(frozen=True)
class ModelResult:
    """The result of building one model. ``table`` reads the written output."""

    model: Model
    status: ModelStatus
    table: DataFrame | None = None
    row_count: int | None = None
    failures: Mapping[DataTest, int] = field(default_factory=dict)
    error: Exception | None = None
    blocked_by: str | None = None

    @property
    def failed_tests(self) -> int | None:
        """The number of failed tests, or ``None`` if the model was not written."""
        return (
            None
            if self.table is None
            else sum(count > 0 for count in self.failures.values())
        )


@dataclass(frozen=True)
class Build:
    """Builds the silver and gold layers from ``bronze`` into its warehouse.

    ``plan_sheet`` overrides the data folder's plan sheet, for plans maintained as CSV.
    """

    bronze: Bronze
    as_of: date
    checking: DataTestMode = DataTestMode.BLOCK
    plan_sheet: DataFrame | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None,
        as_of: date,
        test_mode: DataTestMode = DataTestMode.BLOCK,
    ) -> "Build":
        """Create a build for a data folder. Without ``warehouse_dir``, use a new scratch warehouse."""
        bronze = Bronze(
            DataFolder(spark, data_dir), Warehouse.open(spark, warehouse_dir)
        )
        return cls(bronze, as_of, test_mode)

    def run(self, selectors: Iterable[str] = ("*",)) -> dict[str, ModelResult]:
        """Write and test the selected models. Unselected dependencies are read from storage.

        A model starts as soon as its parents finish, so independent models run concurrently.
        An error stops only that model and its descendants, and is recorded in its result.
        """
        models = select(selectors)
        futures: dict[str, Future[ModelResult]] = {}
        with ThreadPoolExecutor(len(MODELS)) as pool:
            for model in models:
                parent_futures = [
                    futures[name] for name in model.parents if name in futures
                ]
                build_model = inheritable_thread_target(self.bronze.data.spark)(
                    self._build_after
                )
                futures[model.name] = pool.submit(build_model, parent_futures, model)
        return {name: future.result() for name, future in futures.items()}

    def run_or_raise(self, selectors: Iterable[str] = ("*",)) -> dict[str, ModelResult]:
        """Like :meth:`run`, but raise the first model error after the build finishes."""
        results = self.run(selectors)
        for result in results.values():
            if result.error is not None:
                raise result.error
        return results

    def _build_after(
        self, parent_futures: Sequence[Future[ModelResult]], model: Model
    ) -> ModelResult:
        parents = [future.result() for future in parent_futures]
        blockers = [p.blocked_by or p.model.name for p in parents if self._blocks(p)]
        if blockers:
            logger.warning("%s is skipped because of %s", model.name, min(blockers))
            return ModelResult(model, ModelStatus.SKIPPED, blocked_by=min(blockers))
        try:
            return self._write_and_test(model, {p.model.name: p.table for p in parents})
        except Exception as error:
            logger.error("%s failed: %s", model.name, error)
            return ModelResult(model, ModelStatus.ERROR, error=error)

    def _blocks(self, result: ModelResult) -> bool:
        if result.status is ModelStatus.TEST_FAILED:
            return self.checking is DataTestMode.BLOCK
        return result.status is not ModelStatus.OK

    def _write_and_test(
        self, model: Model, upstream_tables: Mapping[str, DataFrame]
    ) -> ModelResult:
        tests = () if self.checking is DataTestMode.OFF else model.tests
        table, counts = self._produce(
            model, upstream_tables, null_count_aggregates(tests)
        )
        row_count = counts["row_count"]
        logger.info("%s: %d rows", model.name, row_count)

        failures = count_failures(table, tests, counts)
        for test, count in failures.items():
            if count:
                logger.warning("%s: %s has %d failures", model.name, test, count)
        status = ModelStatus.TEST_FAILED if any(failures.values()) else ModelStatus.OK
        return ModelResult(model, status, table, row_count, failures)

    def _produce(
        self,
        model: Model,
        upstream_tables: Mapping[str, DataFrame],
        metrics: Mapping[str, Column],
    ) -> tuple[DataFrame, Mapping[str, int]]:
        """Materialize the model and return its table with ``row_count`` and the other ``metrics``."""
        df = model.transform(
            *(self._resolve(source, upstream_tables) for source in model.inputs)
        )
        counts = self._table(model).write(df, **metrics)
        return self._table(model).read(df.schema), counts

    def _table(self, model: Model) -> PublishedTable:
        return self.bronze.warehouse.published(
            model.layer, model.name, PARTITION_DATE_COLUMNS.get(model.name)
        )

    def _resolve(
        self,
        source: BronzeTable | BuildInput | str,
        upstream_tables: Mapping[str, DataFrame],
    ) -> DataFrame | SparkSession | date:
        data_folder = self.bronze.data
        match source:
            case BronzeTable():
                return self.bronze.read(source)
            case BuildInput.SESSION:
                return data_folder.spark
            case BuildInput.AS_OF:
                return self.as_of
            case BuildInput.PLAN_SHEET:
                return (
                    data_folder.plan_sheet()
                    if self.plan_sheet is None
                    else self.plan_sheet
                )
            case name if name in upstream_tables:
                return upstream_tables[name]
            case name:
                return self._table(MODELS[name]).read()


def results_to_frame(spark: SparkSession, results: dict[str, ModelResult]) -> DataFrame:
    """Convert build results to a DataFrame with one row per model."""
    rows = (
        (
            name,
            r.model.layer,
            get_dependency_depth(name),
            r.status,
            r.blocked_by,
            r.row_count,
            r.failed_tests,
        )
        for name, r in results.items()
    )
    return literal_frame(
        spark,
        rows,
        "node string, layer string, level int, status string, blocked_by string,"
        " row_count bigint, failed_tests bigint",
    )


def load_plan_csv(warehouse: Warehouse, path: str, year: int) -> ModelResult:
    """Load a CSV plan as the warehouse's plan sheet, and test its ID columns."""
    plan_df = read_plan_csv(warehouse.spark, path, year)
    build = Build(
        Bronze.open(warehouse.spark, warehouse.root.path), AS_OF, plan_sheet=plan_df
    )
    return build.run_or_raise(["budget_plan"])["budget_plan"]


def build_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    name: str,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build one model and its upstream dependencies, and return its written table.

    Data test failures are logged but do not block the build. Errors are raised.
    """
    build = Build.open(spark, data_dir, warehouse_dir, as_of, DataTestMode.REPORT)
    return build.run_or_raise([f"+{name}"])[name].table
