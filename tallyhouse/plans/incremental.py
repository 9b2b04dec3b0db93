"""Incremental builds that read only new bronze data and rewrite only models with changed inputs."""

import hashlib
import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.operators.frames import fingerprint, aggregate_by
from tallyhouse.plans.build import Build
from tallyhouse.plans.models import MODELS, BuildInput, Model
from tallyhouse.silver.kept import CurrentRecordStore
from tallyhouse.silver.patches import PATCH_SPECS
from tallyhouse.sources.schemas import BronzeTable


class IncrementalBuild(Build):
    """Builds silver from the current record store, labeling each table with its input fingerprint.

    A table with a matching label is tested but not rewritten. For large silver tables, only changed
    rows are recomputed, and the label ends with the record store version that the table reflects.
    After changing the model definitions, run a full :class:`Build` once.
    """

    def _produce(
        self,
        model: Model,
        upstream_tables: Mapping[str, DataFrame],
        metrics: Mapping[str, Column],
    ) -> tuple[DataFrame, Mapping[str, int]]:
        input_states = [self._state_of(source) for source in model.inputs]
        label = hashlib.sha256(repr(input_states).encode()).hexdigest()
        target = self._table(model)
        if model.name in PATCH_SPECS:
            label = f"{label}-{input_states[0]}"
        if (old_label := target.label()) == label:
            table = target.read()
            return (
                table,
                aggregate_by(table, [], row_count=count("*"), **metrics)
                .first()
                .asDict(),
            )
        inputs = [self._resolve(source, upstream_tables) for source in model.inputs]
        if model.name in PATCH_SPECS and old_label:
            last_version = int(old_label.rpartition("-")[2])
            changed_df = CurrentRecordStore(self.bronze).stored(
                model.inputs[0], last_version
            )
            existing_df = target.read()
            df = PATCH_SPECS[model.name].apply(
                existing_df, changed_df, model.transform, *inputs
            )
        else:
            df = model.transform(*inputs)
        counts = target.update(df, **metrics)
        target.set_label(label)
        return target.read(df.schema), counts

    def _state_of(self, source: BronzeTable | BuildInput | str) -> object:
        match source:
            case BronzeTable():
                return CurrentRecordStore(self.bronze).update(source)
            case BuildInput.PLAN_SHEET:
                return fingerprint(self._resolve(source, {}))
            case BuildInput():
                return self.as_of
            case name:
                return self._table(MODELS[name]).label() or uuid.uuid4()

    def _resolve(
        self,
        source: BronzeTable | BuildInput | str,
        upstream_tables: Mapping[str, DataFrame],
    ) -> DataFrame | SparkSession | date:
        if isinstance(source, BronzeTable):
            return CurrentRecordStore(self.bronze).stored(source)
        return super()._resolve(source, upstream_tables)
